WITH known_then AS (
  FROM {{messages}}
  WHERE changed_at <= TIMESTAMP '2025-04-01'
  QUALIFY row_number() OVER (PARTITION BY nu_notific ORDER BY changed_at DESC, rev_id DESC) = 1
),
admitted AS (FROM known_then WHERE tp_oper != 'D' AND hospital)
SELECT TIMESTAMP '2025-04-01' AS as_of, * FROM ({{comorbidity_report: admitted}})
