WITH weekly AS (
  SELECT sg_uf, classi_fin, {{week: dt_sin_pri}} AS week_start, count(*) AS cases, {{deaths}} AS deaths
  FROM stored_cases
  WHERE dt_sin_pri IS NOT NULL
  GROUP BY ALL
)
SELECT
  w.*,
  sum(past.cases) FILTER (w.week_start - past.week_start <= 21) / 4 AS avg_4_weeks,
  sum(past.cases)::BIGINT AS cumulative_cases,
  w.cases / sum(past.cases) FILTER (w.week_start - past.week_start = 7) AS growth
FROM weekly w
JOIN weekly past
  ON past.sg_uf IS NOT DISTINCT FROM w.sg_uf
  AND past.classi_fin IS NOT DISTINCT FROM w.classi_fin
  AND past.week_start <= w.week_start
GROUP BY w.sg_uf, w.classi_fin, w.week_start, w.cases, w.deaths
