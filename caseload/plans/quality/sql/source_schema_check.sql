WITH present AS (
  SELECT 'notifications' AS source, * FROM {{raw_columns: notifications}}
  UNION ALL SELECT 'legacy_notifications', * FROM {{raw_columns: legacy_notifications}}
  UNION ALL SELECT 'revisions', * FROM {{raw_columns: revisions}}
),
needed AS (
  SELECT DISTINCT source, column_name, true AS required
  FROM present, (DESCRIBE stored_cases)
  WHERE column_name = 'nu_notific' OR {{role: column_name}} IN ('number', 'flag', 'coded')
)
SELECT
  source, column_name, raw_name, position, coalesce(required, false) AS required,
  {{role: column_name}} AS role
FROM (SELECT *, lower(raw_name) AS column_name FROM present)
FULL JOIN needed USING (source, column_name)
