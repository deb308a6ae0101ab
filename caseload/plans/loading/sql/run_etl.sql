SELECT
  (SELECT count(*) FROM {{cleaned_export}}) AS row_count,
  (count(*) FILTER (kept))::INTEGER AS column_count,
  (count(*) FILTER (NOT kept))::INTEGER AS dropped_count
FROM {{column_decisions}}
