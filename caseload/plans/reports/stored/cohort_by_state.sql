-- Severity by diagnosis and state, for bound diagnoses, age unit and least age.
WITH cohort AS (
  SELECT classi_fin, sg_uf, uti, evolucao
  FROM cases
  WHERE array_contains(:diagnoses, classi_fin)
    AND tp_idade = :age_unit
    AND nu_idade_n >= :least_age
)
SELECT
  classi_fin,
  sg_uf,
  count(*) AS cases,
  count_if(uti) / count(*) AS icu_rate,
  count_if(evolucao = 'Óbito') / count(*) AS death_rate
FROM cohort
GROUP BY classi_fin, sg_uf;
