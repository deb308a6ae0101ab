SELECT
  nu_notific AS nu_notific,
  count(*) AS copies,
  min(src_seq) AS kept_seq,
  count(DISTINCT (hospital, uti, classi_fin, evolucao)) AS versions,
  first(hospital ORDER BY src_seq) IS DISTINCT FROM '1'
    AND bool_or(hospital IS NOT DISTINCT FROM '1') AS lost_admission,
  first(evolucao ORDER BY src_seq) IS DISTINCT FROM '2'
    AND bool_or(evolucao IS NOT DISTINCT FROM '2') AS lost_death
FROM notifications
GROUP BY nu_notific
HAVING count(*) > 1
