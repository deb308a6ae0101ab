SELECT
  co_mun_res, {{age_band}} AS grupo_risco, nm_mun,
  count(*) AS quantidade, {{icu_rate}} AS taxa_uti, {{death_rate}} AS taxa_obito
FROM {{covid_cases}} LEFT JOIN municipalities ON co_mun = co_mun_res
GROUP BY ALL
