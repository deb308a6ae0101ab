SELECT
  label AS n_comorbidades, cases AS total_casos, icu_rate AS taxa_uti, death_rate AS taxa_letalidade
FROM {{standard_reports: $1}}
WHERE report = 'comorbidity'
ORDER BY label
