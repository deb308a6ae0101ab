SELECT evolucao AS value, count(*) AS row_count
FROM stored_cases
WHERE evolucao NOT IN {{labels: evolucao}}
GROUP BY ALL
