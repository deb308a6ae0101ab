WITH towns AS (FROM municipalities WHERE pop_pediatrico > 0 AND pop_adulto > 0 AND pop_idoso > 0),
states AS (
  SELECT sg_uf, sum(pop_pediatrico) AS young, sum(pop_adulto) AS adult, sum(pop_idoso) AS old
  FROM towns
  GROUP BY ALL
),
nation AS (SELECT sum(young) AS all_young, sum(adult) AS all_adult, sum(old) AS all_old FROM states),
banded AS (
  SELECT towns.sg_uf, src_seq, evolucao, {{age_band}} AS band
  FROM stored_cases JOIN towns ON co_mun = co_mun_res
)
SELECT
  sg_uf,
  (young + adult + old)::BIGINT AS population,
  count(src_seq) AS cases,
  {{deaths}} AS deaths,
  1e5 * cases / population AS case_rate,
  1e5 * deaths / population AS death_rate,
  1e5 * (
    count(*) FILTER (evolucao = 'Óbito' AND band = 'pediatrico') / young * all_young
    + count(*) FILTER (evolucao = 'Óbito' AND band = 'adulto') / adult * all_adult
    + count(*) FILTER (evolucao = 'Óbito' AND band = 'idoso') / old * all_old
  ) / (all_young + all_adult + all_old) AS adjusted_death_rate
FROM states LEFT JOIN banded USING (sg_uf), nation
GROUP BY sg_uf, young, adult, old, all_young, all_adult, all_old
