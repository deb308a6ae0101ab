SELECT
  changed_at::DATE AS day,
  sg_uf AS sg_uf,
  count(*) FILTER (received_at <= changed_at + INTERVAL 72 HOUR) AS on_time,
  count(*) FILTER (received_at > changed_at + INTERVAL 72 HOUR) AS late,
  count(*) FILTER (uti = '1') AS icu
FROM (SELECT DISTINCT * FROM revisions)
WHERE tp_oper = 'I' AND hospital = '1'
GROUP BY ALL
