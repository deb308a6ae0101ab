(
  WITH once AS (SELECT DISTINCT * FROM revisions)
  FROM {{converted_and_normalized: once}} WHERE nu_notific != ''
)
