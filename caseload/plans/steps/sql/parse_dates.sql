WITH lost AS (
  SELECT src_seq, count(*) FILTER ({{date: raw}} IS NULL) AS dates
  FROM notifications UNPIVOT (raw FOR name IN (COLUMNS({{date_names}})))
  GROUP BY ALL
)
SELECT
  src_seq AS src_seq, dt_notific AS dt_notific, dt_sin_pri AS dt_sin_pri, dt_nasc AS dt_nasc,
  dt_interna AS dt_interna, dt_tomo AS dt_tomo, dose_1_cov AS dose_1_cov, dos_re_bi AS dos_re_bi,
  coalesce(dates, 0)::INTEGER AS unreadable
FROM {{converted: notifications}} LEFT JOIN lost USING (src_seq)
