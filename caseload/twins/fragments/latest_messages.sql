(
  FROM {{messages}}
  QUALIFY row_number() OVER (PARTITION BY nu_notific ORDER BY changed_at DESC, rev_id DESC) = 1
)
