(
  WITH first_records AS (
    FROM notifications QUALIFY src_seq = min(src_seq) OVER (PARTITION BY nu_notific)
  )
  FROM {{converted_and_normalized: first_records}} WHERE hospital
)
