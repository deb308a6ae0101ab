WITH fates AS (
  SELECT sg_uf, CASE
    WHEN src_seq > min(src_seq) OVER (PARTITION BY nu_notific) THEN 'repeat'
    WHEN hospital IN ('1', '2') THEN hospital
    ELSE 'unknown'
  END AS fate
  FROM notifications
)
SELECT
  sg_uf AS sg_uf,
  count(*) AS raw_rows,
  count(*) FILTER (fate = 'repeat') AS duplicates,
  count(*) FILTER (fate = '2') AS not_admitted,
  count(*) FILTER (fate = 'unknown') AS admission_unknown,
  count(*) FILTER (fate = '1') AS loaded
FROM fates
GROUP BY ALL
