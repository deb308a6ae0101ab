WITH timed AS (
  SELECT *, lead(changed_at) OVER (PARTITION BY nu_notific ORDER BY changed_at, rev_id) AS valid_to
  FROM {{messages}}
)
SELECT
  nu_notific AS nu_notific,
  row_number() OVER (PARTITION BY nu_notific ORDER BY changed_at, rev_id)::INTEGER AS version,
  rev_id AS rev_id,
  changed_at AS valid_from,
  valid_to,
  valid_to IS NULL AS is_current,
  classi_fin AS classi_fin, evolucao AS evolucao, uti AS uti
FROM timed
WHERE tp_oper != 'D'
