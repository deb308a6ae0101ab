WITH stays AS (
  SELECT {{bucket}} AS n_comorbidades, (dt_evoluca - dt_interna)::INTEGER AS day, evolucao
  FROM {{covid_cases}}
  WHERE dt_interna <= dt_evoluca
),
daily AS (
  SELECT
    n_comorbidades,
    day,
    (SELECT count(*) FROM stays s WHERE s.n_comorbidades = t.n_comorbidades AND s.day >= t.day) AS at_risk,
    {{deaths}} AS deaths,
    count(*) - {{deaths}} AS censored
  FROM stays t
  GROUP BY n_comorbidades, day
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY n_comorbidades ORDER BY day) AS survival
FROM daily
