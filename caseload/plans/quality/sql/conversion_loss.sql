WITH filled AS (
  FROM (SELECT count(COLUMNS(*)) FROM notifications) UNPIVOT (filled FOR name IN (COLUMNS(*)))
),
nines AS (
  FROM (SELECT count(nullif(COLUMNS(*)::VARCHAR = '9', false)) FROM notifications)
  UNPIVOT (nines FOR name IN (COLUMNS(*)))
),
converted AS (
  SELECT upper(name) AS name, converted
  FROM (SELECT count(COLUMNS(*)) FROM {{converted: notifications}})
  UNPIVOT (converted FOR name IN (COLUMNS(*)))
)
SELECT
  lower(name) AS column_name,
  {{role: name}} AS kind,
  (SELECT count(*) FROM notifications) - filled AS raw_null,
  converted,
  if(kind IN ('flag', 'coded') AND column_name != 'classi_fin', nines, 0) AS unknown_code,
  filled - converted - unknown_code AS unreadable,
  unreadable / nullif(filled, 0) AS loss_rate
FROM filled JOIN nines USING (name) JOIN converted USING (name)
WHERE kind IN ('date', 'number', 'flag', 'coded')
