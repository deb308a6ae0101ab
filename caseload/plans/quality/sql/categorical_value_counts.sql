SELECT
  column_name,
  value,
  count(*) AS row_count,
  count(*) / (SELECT count(*) FROM stored_cases) AS share,
  CASE WHEN column_name NOT IN ('sg_uf', 'fab_cov_1') THEN
    value IS NULL OR EXISTS (FROM {{code_books}} WHERE field = column_name AND label = value)
  END AS accepted
FROM stored_cases UNPIVOT INCLUDE NULLS (
  value FOR column_name IN (sg_uf, fab_cov_1, cs_sexo, cs_raca, cs_escol_n, evolucao, classi_fin)
)
GROUP BY column_name, value
