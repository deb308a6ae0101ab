WITH weekly AS (
  SELECT co_regiao, {{week: dt_sin_pri}} AS week_start, count(*) AS cases
  FROM stored_cases JOIN municipalities ON co_mun = co_mun_res
  WHERE dt_sin_pri IS NOT NULL AND co_regiao IS NOT NULL
  GROUP BY ALL
),
baselines AS (
  SELECT w.*, coalesce(past.cases, 0) AS earlier
  FROM (SELECT *, unnest(range(1, 9)) AS back FROM weekly) w
  LEFT JOIN weekly past
    ON past.co_regiao = w.co_regiao AND past.week_start = w.week_start - 7 * back::INTEGER
)
SELECT
  co_regiao, week_start, cases, avg(earlier) AS baseline_mean, stddev_pop(earlier) AS baseline_sd
FROM baselines
GROUP BY ALL
HAVING cases >= 5 AND cases > baseline_mean + 3 * baseline_sd + 1e-9
