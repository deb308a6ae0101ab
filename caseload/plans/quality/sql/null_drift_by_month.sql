WITH monthly AS (
  SELECT {{month: dt_notific}} AS month, count(*) AS total, count(COLUMNS(*))
  FROM {{cleaned_export}}
  GROUP BY 1
),
counts AS (
  SELECT
    month, name, total, total - filled AS nulls,
    sum(total - filled) OVER (PARTITION BY name) AS all_nulls,
    sum(total) OVER (PARTITION BY name) AS all_rows
  FROM monthly UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE (month, total))))
)
SELECT
  month,
  lower(name) AS column_name,
  total AS total_rows,
  100.0::DOUBLE * nulls / total AS null_pct,
  100.0::DOUBLE * all_nulls / all_rows AS overall_pct,
  (10 * nulls > 7 * total) != (10 * all_nulls > 7 * all_rows) AS flips
FROM counts
