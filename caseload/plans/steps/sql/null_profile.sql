SELECT
  lower(name) AS column_name,
  total - filled AS null_count,
  total AS total_rows,
  100.0::DOUBLE * (total - filled) / nullif(total, 0) AS null_pct
FROM (SELECT count(*) AS total, count(COLUMNS(*)) FROM notifications)
UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE total)))
