WITH failures AS (
  SELECT 'unique' AS check_name, 'nu_notific' AS column_name, src_seq, nu_notific, nu_notific AS value
    FROM stored_cases WHERE nu_notific IS NOT NULL QUALIFY count(*) OVER (PARTITION BY nu_notific) > 1
  UNION ALL SELECT 'not_null', 'nu_notific', src_seq, nu_notific, NULL
    FROM stored_cases WHERE nu_notific IS NULL
  UNION ALL SELECT 'rule', 'hospital', src_seq, nu_notific, 'false'
    FROM stored_cases WHERE NOT hospital
  UNION ALL SELECT 'accepted_values', 'evolucao', src_seq, nu_notific, evolucao
    FROM stored_cases WHERE evolucao NOT IN {{labels: evolucao}}
  UNION ALL SELECT 'accepted_values', 'classi_fin', src_seq, nu_notific, classi_fin
    FROM stored_cases WHERE classi_fin NOT IN {{labels: classi_fin}}
)
SELECT *, count(*) OVER (PARTITION BY check_name, column_name, value) AS value_rows
FROM failures
