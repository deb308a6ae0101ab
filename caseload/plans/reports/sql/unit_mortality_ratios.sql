WITH risks AS (
  SELECT
    co_uni_not,
    evolucao,
    avg(((evolucao = 'Óbito') IS TRUE)::INTEGER)
      OVER (PARTITION BY classi_fin, {{age_band}}, {{bucket}}) AS risk
  FROM stored_cases
)
SELECT
  co_uni_not, count(*) AS cases, {{deaths}} AS deaths, sum(risk) AS expected,
  {{deaths}} / nullif(sum(risk), 0) AS ratio
FROM risks
GROUP BY co_uni_not
