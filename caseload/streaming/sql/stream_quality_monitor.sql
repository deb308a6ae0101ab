SELECT
  received_at::DATE AS day,
  count(*) AS deliveries,
  count(DISTINCT rev_id) AS messages,
  count(DISTINCT rev_id) FILTER (coalesce({{stripped: nu_notific}}, '') = '') AS no_key,
  count(DISTINCT rev_id) FILTER (tp_oper != 'D' AND hospital IS DISTINCT FROM '1') AS not_admitted,
  count(DISTINCT rev_id) FILTER (tp_oper != 'D' AND evolucao NOT IN ('1', '2', '3', '9')) AS bad_outcome,
  count(DISTINCT rev_id)
    FILTER (tp_oper != 'D' AND classi_fin NOT IN ('1', '2', '3', '4', '5')) AS bad_diagnosis,
  100 * greatest(no_key, bad_outcome, bad_diagnosis) > messages AS alert
FROM revisions
GROUP BY day
