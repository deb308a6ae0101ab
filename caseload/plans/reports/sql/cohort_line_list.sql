SELECT
  src_seq, nu_notific, co_mun_res,
  {{age_band}} AS grupo_risco,
  {{comorbidity_count}} AS total_comorbidades,
  {{bucket}} AS n_comorbidades,
  uti IS TRUE AS icu,
  (evolucao = 'Óbito') IS TRUE AS died
FROM {{covid_cases}}
WHERE hospital
