WITH curve AS (
  SELECT lag::INTEGER AS lag, lag ** ((4.7 / 2.9) ** 2 - 1) * exp(-lag * 4.7 / 2.9 ** 2) AS density
  FROM range(1, 22) AS days(lag)
),
shares AS (SELECT lag, density / sum(density) OVER () AS share FROM curve),
onsets AS (
  SELECT m.sg_uf, c.dt_sin_pri
  FROM {{covid_cases}} c JOIN municipalities m ON m.co_mun = c.co_mun_res
  WHERE c.dt_sin_pri IS NOT NULL
),
observed AS (
  SELECT sg_uf, {{week: dt_sin_pri}} AS week_start, count(*) AS cases FROM onsets GROUP BY ALL
),
caused AS (
  SELECT sg_uf, {{week: (dt_sin_pri + lag)}} AS week_start, sum(share) AS expected
  FROM (SELECT *, unnest(range(1, 22))::INTEGER AS lag FROM onsets) JOIN shares USING (lag)
  GROUP BY ALL
)
SELECT
  sg_uf, week_start, cases, expected,
  (cases + 1) / (expected + 0.2) AS r,
  r * (1 - 1 / (9 * (cases + 1)) - 1.96 / (3 * sqrt(cases + 1))) ** 3 AS r_low,
  r * (1 - 1 / (9 * (cases + 1)) + 1.96 / (3 * sqrt(cases + 1))) ** 3 AS r_high,
  r_low > 1 AS growing
FROM observed JOIN caused USING (sg_uf, week_start)
