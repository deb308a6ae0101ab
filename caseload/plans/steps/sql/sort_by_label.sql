SELECT {{bucket}} AS n_comorbidades, count(*) AS cases FROM stored_cases GROUP BY ALL ORDER BY 1
