(
  SELECT
    'age' AS report, {{age_band}} AS label,
    count(*) AS cases, {{icu_rate}} AS icu_rate, {{death_rate}} AS death_rate
  FROM $1
  WHERE classi_fin = 'SRAG por covid-19' AND co_mun_res = '261160'
  GROUP BY ALL
  UNION ALL
  SELECT 'comorbidity', {{bucket}}, count(*), {{icu_rate}}, {{death_rate}}
  FROM $1
  WHERE classi_fin = 'SRAG por covid-19'
  GROUP BY ALL
)
