WITH RECURSIVE has AS (
  SELECT src_seq, uti, evolucao, factor
  FROM {{covid_cases}} UNPIVOT (has_it FOR factor IN ({{comorbidities}}))
  WHERE has_it
),
sets AS (
  SELECT src_seq, uti, evolucao, factor AS factors, factor AS last, 1 AS size FROM has
  UNION ALL
  SELECT src_seq, sets.uti, sets.evolucao, factors || '+' || factor, factor, size + 1
  FROM sets JOIN has USING (src_seq)
  WHERE factor > last
)
SELECT
  factors, size, count(*) AS cases,
  count(*) / (SELECT count(*) FROM {{covid_cases}}) AS support,
  {{icu_rate}} AS icu_rate, {{death_rate}} AS death_rate
FROM sets
GROUP BY factors, size
HAVING 200 * count(*) >= (SELECT count(*) FROM {{covid_cases}})
