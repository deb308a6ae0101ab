WITH known AS (
  SELECT
    {{week: dt_sin_pri}} AS week_start,
    ((DATE '2023-12-24' - week_start) // 7)::INTEGER AS age_weeks,
    ({{week: dt_digita}} - week_start) // 7 AS delay
  FROM stored_cases
  WHERE dt_sin_pri <= dt_digita AND dt_digita <= '2023-12-30'
),
factors AS (
  SELECT d, count(*) FILTER (delay <= d + 1) / nullif(count(*) FILTER (delay <= d), 0) AS factor
  FROM range(12) AS steps(d) JOIN known ON age_weeks > d
  GROUP BY d
)
SELECT
  week_start,
  age_weeks,
  count(*) AS reported,
  count(*) * coalesce((SELECT product(factor) FROM factors WHERE d >= age_weeks), 1) AS expected
FROM known
GROUP BY week_start, age_weeks
