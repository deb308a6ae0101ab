WITH records AS (
  SELECT
    sg_uf, co_mun_res, {{month: dt_sin_pri}} AS onset_month, {{age_band}} AS grupo_risco, cs_sexo,
    classi_fin, uti, evolucao
  FROM stored_cases
),
by_town AS (
  SELECT *, count(*) OVER (PARTITION BY sg_uf, co_mun_res, onset_month, grupo_risco, cs_sexo) AS n0
  FROM records
),
by_state AS (
  SELECT *, count(*) OVER (PARTITION BY n0 < 5, sg_uf, onset_month, grupo_risco, cs_sexo) AS n1
  FROM by_town
),
by_person AS (
  SELECT
    *,
    count(*) OVER (PARTITION BY n0 < 5 AND n1 < 5, grupo_risco, cs_sexo) AS n2,
    CASE WHEN n0 >= 5 THEN 0 WHEN n1 >= 5 THEN 1 ELSE 2 END AS level
  FROM by_state
)
SELECT
  level,
  CASE WHEN level < 2 THEN sg_uf END AS sg_uf,
  CASE WHEN level < 1 THEN co_mun_res END AS co_mun_res,
  CASE WHEN level < 2 THEN onset_month END AS onset_month,
  grupo_risco, cs_sexo, [n0, n1, n2][level + 1] AS group_size, classi_fin, uti, evolucao
FROM by_person
WHERE group_size >= 5
