SELECT
  home.co_regiao AS from_region,
  care.co_regiao AS to_region,
  count(*) AS cases,
  count(*) / sum(count(*)) OVER (PARTITION BY home.co_regiao) AS share,
  count(*) FILTER (co_mun_res != co_mu_inte) AS other_town,
  {{death_rate}} AS death_rate
FROM stored_cases
LEFT JOIN municipalities home ON home.co_mun = co_mun_res
LEFT JOIN municipalities care ON care.co_mun = co_mu_inte
GROUP BY home.co_regiao, care.co_regiao
