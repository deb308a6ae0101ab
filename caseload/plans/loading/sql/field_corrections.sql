WITH versions AS (
  SELECT
    nu_notific, changed_at, rev_id,
    COLUMNS(* EXCLUDE (nu_notific, changed_at, rev_id, received_at, tp_oper))::VARCHAR
  FROM {{messages}}
  WHERE tp_oper != 'D'
),
steps AS (
  SELECT
    lower(field) AS field, value,
    lag(value) OVER in_order AS earlier,
    changed_at::DATE - (lag(changed_at) OVER in_order)::DATE AS days
  FROM versions
  UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (nu_notific, changed_at, rev_id))))
  WINDOW in_order AS (PARTITION BY nu_notific, field ORDER BY changed_at, rev_id)
)
SELECT
  field,
  count(*) FILTER (earlier IS NULL) AS filled,
  count(*) FILTER (earlier != value) AS changed,
  count(*) FILTER (value IS NULL) AS cleared,
  avg(days) AS mean_days
FROM steps
WHERE days IS NOT NULL AND earlier IS DISTINCT FROM value
GROUP BY ALL
