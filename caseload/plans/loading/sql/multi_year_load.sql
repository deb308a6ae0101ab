WITH both_years AS (
  SELECT 2024 AS export_year, * FROM notifications
  UNION ALL BY NAME
  SELECT 2021 AS export_year, * FROM legacy_notifications
),
first_records AS (
  FROM both_years
  QUALIFY row_number() OVER (PARTITION BY nu_notific ORDER BY export_year DESC, src_seq) = 1
)
SELECT
  export_year AS export_year, src_seq AS src_seq, nu_notific AS nu_notific,
  dt_sin_pri AS dt_sin_pri, nu_idade_n AS nu_idade_n, obes_imc AS obes_imc, cs_sexo AS cs_sexo,
  classi_fin AS classi_fin, evolucao AS evolucao, uti AS uti, trat_cov AS trat_cov,
  ave_suino AS ave_suino
FROM {{converted_and_normalized: first_records}}
WHERE hospital
