SELECT label AS grupo_risco, cases AS quantidade, icu_rate AS taxa_uti, death_rate AS taxa_obito
FROM {{standard_reports: $1}}
WHERE report = 'age'
