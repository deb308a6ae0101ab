(
  SELECT column_name AS raw_name, row_number() OVER ()::INTEGER AS position, column_type
  FROM (DESCRIBE $1)
)
