SELECT
  classi_fin,
  evolucao,
  uti IS TRUE AS icu,
  count(*) AS stays,
  sum(days)::BIGINT AS bed_days,
  avg(days) AS mean_days,
  list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
  list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days
FROM (SELECT *, (dt_evoluca - dt_interna)::INTEGER AS days FROM stored_cases)
WHERE days >= 0
GROUP BY 1, 2, 3
