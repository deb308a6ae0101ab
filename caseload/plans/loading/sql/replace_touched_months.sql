WITH latest AS {{latest_messages}},
movements AS (
  SELECT dt_sin_pri, if(nu_notific IN (SELECT nu_notific FROM latest), 'removed', 'stays') AS fate
  FROM stored_cases
  UNION ALL
  SELECT dt_sin_pri, 'added' FROM latest WHERE tp_oper != 'D' AND hospital
)
SELECT
  {{month: dt_sin_pri}} AS onset_month,
  count(*) FILTER (fate != 'added') AS rows_before,
  count(*) FILTER (fate = 'removed') AS removed,
  count(*) FILTER (fate = 'added') AS added,
  count(*) FILTER (fate != 'removed') AS rows_after,
  bool_or(fate != 'stays') AS rewritten
FROM movements
GROUP BY ALL
