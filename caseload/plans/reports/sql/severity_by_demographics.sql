WITH groups AS (
  SELECT dimension, value, count(*) AS n, {{icu_rate}} AS icu_rate, {{death_rate}} AS p, 1.96::DOUBLE AS z
  FROM {{covid_cases}} UNPIVOT INCLUDE NULLS (value FOR dimension IN (cs_sexo, cs_raca, cs_escol_n))
  GROUP BY ALL
),
scored AS (
  SELECT
    *,
    (p + z * z / (2 * n)) / (1 + z * z / n) AS centre,
    z * sqrt(p * (1 - p) / n + z * z / (4 * n * n)) / (1 + z * z / n) AS margin
  FROM groups
)
SELECT
  dimension, value, n AS cases, icu_rate, p AS death_rate,
  if(p = 0, 0, centre - margin) AS death_low,
  if(p = 1, 1, centre + margin) AS death_high
FROM scored
