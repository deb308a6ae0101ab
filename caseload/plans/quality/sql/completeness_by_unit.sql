SELECT
  co_uni_not,
  nm_uni,
  count(*) AS cases,
  count(evolucao) / count(*) AS outcome_filled,
  count(classi_fin) / count(*) AS diagnosis_filled,
  count(uti) / count(*) AS icu_filled,
  count(cs_raca) / count(*) AS race_filled,
  count(evolucao || classi_fin || uti || cs_raca) / count(*) AS all_filled
FROM stored_cases LEFT JOIN health_units ON co_uni = co_uni_not
GROUP BY ALL
