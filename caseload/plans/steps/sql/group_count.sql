SELECT {{age_band}} AS grupo_risco, count(*) AS cases FROM stored_cases GROUP BY ALL
