WITH counts AS (
  SELECT co_mun_res, {{month: dt_sin_pri}} AS onset_month, classi_fin, count(*) AS n, {{deaths}} AS d
  FROM stored_cases
  GROUP BY ALL
)
SELECT
  co_mun_res, onset_month, classi_fin,
  CASE WHEN n >= 5 THEN n END AS cases,
  CASE WHEN n >= 5 AND (d = 0 OR d >= 5) THEN d END AS deaths,
  cases IS NULL OR deaths IS NULL AS suppressed
FROM counts
