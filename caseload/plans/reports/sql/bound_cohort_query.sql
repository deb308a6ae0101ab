SELECT classi_fin, sg_uf, count(*) AS cases, {{icu_rate}} AS icu_rate, {{death_rate}} AS death_rate
FROM stored_cases
WHERE classi_fin IN ('SRAG por influenza', 'SRAG por covid-19') AND tp_idade = '3' AND nu_idade_n >= 60
GROUP BY ALL
