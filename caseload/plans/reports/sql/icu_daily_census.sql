WITH days AS (
  SELECT
    co_uni_not, dt_entuti, dt_saiduti,
    unnest(generate_series(dt_entuti, dt_saiduti, INTERVAL 1 DAY))::DATE AS day
  FROM stored_cases
  WHERE uti AND co_uni_not IS NOT NULL AND dt_entuti <= dt_saiduti
)
SELECT
  co_uni_not,
  day,
  count(*) AS patients,
  count(*) FILTER (day = dt_entuti) AS entries,
  count(*) FILTER (day = dt_saiduti) AS exits,
  leitos_uti,
  count(*) > leitos_uti AS over_capacity
FROM days LEFT JOIN health_units ON co_uni = co_uni_not
GROUP BY co_uni_not, day, leitos_uti
