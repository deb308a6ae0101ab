(
  SELECT 'unique' AS check_name, 'nu_notific' AS column_name,
    (SELECT count(nu_notific) FROM $1)
    - (SELECT count(nu_notific) FROM (SELECT DISTINCT nu_notific FROM $1)) AS violations
  UNION ALL SELECT 'not_null', 'nu_notific', count(*) - count(nu_notific) FROM $1
  UNION ALL SELECT 'rule', 'hospital', count(*) FILTER (NOT hospital) FROM $1
  UNION ALL SELECT 'accepted_values', 'evolucao', count(evolucao)
    FROM (SELECT evolucao FROM $1 EXCEPT {{labels: evolucao}})
  UNION ALL SELECT 'accepted_values', 'classi_fin', count(classi_fin)
    FROM (SELECT classi_fin FROM $1 EXCEPT {{labels: classi_fin}})
)
