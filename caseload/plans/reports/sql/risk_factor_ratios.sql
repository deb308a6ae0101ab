WITH answers AS (
  FROM {{covid_cases}} UNPIVOT INCLUDE NULLS (has_it FOR factor IN ({{comorbidities}}))
),
counts AS (
  SELECT
    factor,
    count(src_seq) FILTER (has_it) AS n1,
    count(src_seq) FILTER (has_it IS NOT TRUE) AS n0,
    count(src_seq) FILTER (has_it AND evolucao = 'Óbito') AS a,
    count(src_seq) FILTER (has_it IS NOT TRUE AND evolucao = 'Óbito') AS b
  FROM (SELECT column_name AS factor FROM (DESCRIBE SELECT {{comorbidities}} FROM stored_cases))
  LEFT JOIN answers USING (factor)
  GROUP BY factor
)
SELECT
  factor, n1 AS exposed, n0 AS unexposed, a AS exposed_deaths, b AS unexposed_deaths,
  CASE WHEN a > 0 AND b > 0 THEN (a / n1) / (b / n0) END AS risk_ratio,
  risk_ratio * exp(-1.96 * sqrt((1 / a - 1 / n1) + (1 / b - 1 / n0))) AS ci_low,
  risk_ratio * exp(1.96 * sqrt((1 / a - 1 / n1) + (1 / b - 1 / n0))) AS ci_high
FROM counts
