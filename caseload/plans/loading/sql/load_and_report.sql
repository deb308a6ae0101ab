WITH loaded AS {{cleaned_export}}
FROM {{standard_reports: loaded}}
WHERE NOT list_has_any(
  {{dropped}},
  ['classi_fin', 'uti', 'evolucao'] || CASE report
    WHEN 'age' THEN ['co_mun_res', 'nu_idade_n', 'tp_idade']
    ELSE ['cardiopati', 'diabetes', 'pneumopati', 'imunodepre', 'neurologic']
  END
)
