SELECT classi_fin, count(*) AS cases, {{icu_rate}} AS icu_rate, {{death_rate}} AS death_rate
FROM stored_cases
GROUP BY ALL
