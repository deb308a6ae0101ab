SELECT
  grouping(sg_uf, classi_fin, grupo_risco)::INTEGER AS level,
  sg_uf, classi_fin, grupo_risco,
  count(*) AS cases, {{icu_rate}} AS icu_rate, {{death_rate}} AS death_rate
FROM (SELECT *, {{age_band}} AS grupo_risco FROM stored_cases)
GROUP BY CUBE (sg_uf, classi_fin, grupo_risco)
HAVING count(*) > 0
