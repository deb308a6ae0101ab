WITH keys AS (
  SELECT 'notifications' AS source, nu_notific, 1 AS one FROM notifications
  UNION ALL SELECT 'legacy_notifications', nu_notific, 1 FROM legacy_notifications
  UNION ALL SELECT 'revisions', nu_notific, 1 FROM revisions
  UNION ALL SELECT 'stored_cases', nu_notific, 1 FROM stored_cases
)
SELECT
  source,
  count(one) AS total_rows,
  count(one) - count(nu_notific) AS null_keys,
  count(DISTINCT nu_notific) AS distinct_keys,
  count(nu_notific) - count(DISTINCT nu_notific) AS surplus,
  coalesce(max(copies), 0) AS max_copies
FROM (
  SELECT unnest(['notifications', 'legacy_notifications', 'revisions', 'stored_cases']) AS source
)
LEFT JOIN (SELECT *, count(nu_notific) OVER (PARTITION BY source, nu_notific) AS copies FROM keys)
  USING (source)
GROUP BY source
