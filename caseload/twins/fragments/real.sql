CASE
  WHEN regexp_full_match($1::VARCHAR, '(?i)[+-]?nan') THEN 'nan'::DOUBLE
  WHEN regexp_full_match($1::VARCHAR, '(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)')
    THEN try_cast($1 AS DOUBLE)
END
