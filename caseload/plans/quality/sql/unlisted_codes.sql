WITH answers AS (
  SELECT source, src_seq, lower(name) AS column_name, code
  FROM (
    SELECT 'notifications' AS source, * FROM notifications
    UNION ALL BY NAME
    SELECT 'legacy_notifications' AS source, * FROM legacy_notifications
  ) UNPIVOT (code FOR name IN (COLUMNS(lambda c: {{role: c}} IN ('flag', 'coded'))))
),
counted AS (
  SELECT
    source, column_name, code, count(*) AS row_count,
    count(*) / sum(count(*)) OVER (PARTITION BY source, column_name) AS share,
    min(src_seq) AS first_seq
  FROM answers
  GROUP BY source, column_name, code
)
FROM counted
WHERE NOT (code = '9' AND column_name != 'classi_fin')
  AND NOT (code IN ('1', '2') AND {{role: column_name}} = 'flag')
  AND (column_name, code) NOT IN (SELECT (field, book.code) FROM {{code_books}})
