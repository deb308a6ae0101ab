WITH outcomes AS (
  SELECT
    rev_id AS rev_id, nu_notific AS nu_notific, changed_at AS changed_at,
    lag(if(tp_oper = 'D', NULL, evolucao))
      OVER (PARTITION BY nu_notific ORDER BY changed_at, rev_id) AS old_outcome,
    if(tp_oper = 'D', NULL, evolucao) AS new_outcome
  FROM {{messages}}
)
SELECT *, CASE 'Óbito' WHEN new_outcome THEN 1 WHEN old_outcome THEN -1 ELSE 0 END AS death_delta
FROM outcomes
WHERE old_outcome IS DISTINCT FROM new_outcome
