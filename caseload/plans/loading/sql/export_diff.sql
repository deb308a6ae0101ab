WITH latest AS {{latest_messages}},
exported AS (
  FROM {{converted_and_normalized: notifications}}
  QUALIFY src_seq = min(src_seq) OVER (PARTITION BY nu_notific)
),
new_values AS (
  FROM (SELECT COLUMNS(* EXCLUDE (rev_id, changed_at, received_at, tp_oper))::VARCHAR FROM latest)
  UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE nu_notific)))
),
old_values AS (
  FROM (SELECT COLUMNS(*)::VARCHAR FROM exported SEMI JOIN latest USING (nu_notific))
  UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE nu_notific)))
),
differences AS (
  SELECT n.nu_notific, string_agg(lower(n.field), ',' ORDER BY lower(n.field)) AS fields
  FROM new_values n JOIN old_values o ON n.nu_notific = o.nu_notific AND n.field = o.field
  WHERE n.value IS DISTINCT FROM o.value
  GROUP BY ALL
)
SELECT
  nu_notific AS nu_notific, rev_id AS rev_id, src_seq AS src_seq,
  CASE
    WHEN tp_oper = 'D' THEN 'withdrawn'
    WHEN src_seq IS NULL THEN 'new'
    WHEN fields IS NOT NULL THEN 'changed'
    ELSE 'same'
  END AS change,
  CASE WHEN tp_oper != 'D' THEN fields END AS changed_fields
FROM latest LEFT JOIN exported USING (nu_notific) LEFT JOIN differences USING (nu_notific)
