WITH spelled AS (
  SELECT
    nu_notific AS spelling, src_seq,
    hospital = '1' AND src_seq = min(src_seq) OVER (PARTITION BY nu_notific) AS is_loaded
  FROM notifications
)
SELECT
  {{normalized: spelling}} AS nu_notific,
  count(DISTINCT spelling) AS spellings,
  count(*) AS raw_rows,
  min(src_seq) AS first_seq,
  count(*) FILTER (is_loaded) AS loaded_rows
FROM spelled
GROUP BY 1
HAVING spellings > 1
