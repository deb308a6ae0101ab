WITH towns AS (
  SELECT m.sg_uf, co_mun, nm_mun, count(*) AS cases, {{deaths}} AS deaths, {{death_rate}} AS death_rate
  FROM stored_cases JOIN municipalities m ON co_mun = co_mun_res
  GROUP BY ALL
  HAVING count(*) >= 10
)
SELECT
  sg_uf,
  row_number() OVER (PARTITION BY sg_uf ORDER BY death_rate DESC, cases DESC, co_mun)::INTEGER AS rank,
  co_mun, nm_mun, cases, deaths, death_rate
FROM towns
QUALIFY rank <= 5
