-- The national report: COVID-19 cases by number of comorbidities. An unknown one counts as absent.
WITH per_count AS (
  SELECT
    size(array_remove(array_compact(array(
      cardiopati, diabetes, pneumopati, renal, obesidade,
      imunodepre, hepatica, neurologic, hematologi, sind_down
    )), false)) AS conditions,
    count(*) AS patients,
    count_if(uti) AS in_icu,
    count_if(evolucao = 'Óbito') AS deaths
  FROM cases
  WHERE classi_fin = 'SRAG por covid-19'
  GROUP BY ALL
)
SELECT
  if(conditions < 3, string(conditions), '3+') AS n_comorbidades,
  sum(patients) AS total_casos,
  sum(in_icu) / sum(patients) AS taxa_uti,
  sum(deaths) / sum(patients) AS taxa_letalidade
FROM per_count
GROUP BY ALL
ORDER BY n_comorbidades;
