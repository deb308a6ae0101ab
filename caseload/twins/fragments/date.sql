CASE
  WHEN regexp_matches($1, '^(0000|../../0000)') THEN NULL
  WHEN regexp_full_match($1, '\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?)?')
    THEN try_strptime(left($1, 10), '%Y-%m-%d')::DATE
  WHEN regexp_full_match($1, '\d\d/\d\d/\d{4}( ([01]\d|2[0-3])(:[0-5]\d){2})?')
    THEN try_strptime(left($1, 10), '%d/%m/%Y')::DATE
END
