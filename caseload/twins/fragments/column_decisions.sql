(
  WITH counts AS (SELECT count(*) AS total, count(COLUMNS(*)) FROM {{cleaned_export}})
  SELECT
    lower(name) AS column_name,
    total - filled AS null_count,
    100.0::DOUBLE * (total - filled) / nullif(total, 0) AS null_pct,
    lower(name) IN {{protected}} AS protected,
    lower(name) IN {{protected}} OR 100 * (total - filled) <= 70 * total AS kept
  FROM counts UNPIVOT (filled FOR name IN (COLUMNS(* EXCLUDE total)))
)
