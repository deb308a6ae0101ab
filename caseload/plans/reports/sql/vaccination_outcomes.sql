SELECT
  {{age_band}} AS grupo_risco,
  list_unique(list_filter(
    [dose_1_cov, dose_2_cov, dose_ref, dos_re_bi], lambda day: day + 14 <= dt_sin_pri
  ))::INTEGER AS doses,
  count(*) AS cases, {{icu_rate}} AS icu_rate, {{death_rate}} AS death_rate
FROM {{covid_cases}}
WHERE dt_sin_pri IS NOT NULL
GROUP BY ALL
