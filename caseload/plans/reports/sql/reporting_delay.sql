WITH groups AS (
  SELECT
    sg_uf,
    {{month: dt_sin_pri}} AS onset_month,
    list(delay ORDER BY delay) FILTER (delay >= 0) AS delays,
    count(*) FILTER (delay >= 0) AS n,
    count(*) FILTER (delay < 0) AS negative
  FROM (SELECT *, (dt_digita - dt_sin_pri)::INTEGER AS delay FROM stored_cases)
  WHERE delay IS NOT NULL
  GROUP BY ALL
)
SELECT
  sg_uf, onset_month, n AS cases, negative,
  delays[(n + 1) // 2] AS median_days,
  delays[(9 * n + 9) // 10] AS p90_days,
  list_avg(delays) AS mean_days,
  len(list_filter(delays, lambda delay: delay <= 7)) / n AS within_7_days
FROM groups
