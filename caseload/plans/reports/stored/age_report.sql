-- The city report: COVID-19 cases of one municipality's residents, by age band.
-- An age that is missing or has no known unit counts as elderly.
SELECT
  CASE
    WHEN tp_idade IN ('1', '2') THEN 'pediatrico'
    WHEN NOT (tp_idade <=> '3') OR nu_idade_n IS NULL OR nu_idade_n >= 60 THEN 'idoso'
    ELSE if(nu_idade_n < 17, 'pediatrico', 'adulto')
  END AS grupo_risco,
  count(*) AS quantidade,
  count_if(uti) / count(*) AS taxa_uti,
  count_if(evolucao = 'Óbito') / count(*) AS taxa_obito
FROM cases
WHERE co_mun_res = '261160'
  AND classi_fin = 'SRAG por covid-19'
GROUP BY ALL;
