SELECT
  nu_notific AS nu_notific, src_seq AS src_seq, count(*) OVER (PARTITION BY nu_notific) AS copies,
  dt_digita AS dt_digita, hospital AS hospital, classi_fin AS classi_fin, evolucao AS evolucao
FROM {{converted_and_normalized: notifications}}
WHERE nu_notific != ''
QUALIFY row_number() OVER (PARTITION BY nu_notific ORDER BY dt_digita DESC NULLS LAST, src_seq DESC) = 1
