(
  SELECT
    lower(regexp_replace(
      COLUMNS(lambda name: {{role: name}} = 'text' AND lower(name) != 'tp_oper'),
      '^[\s\p{Z}\x0B\x85]+|[\s\p{Z}\x0B\x85]+$', '', 'g'
    )),
    COLUMNS(lambda name: {{role: name}} != 'text' OR lower(name) = 'tp_oper')
  FROM {{converted: $1}}
)
