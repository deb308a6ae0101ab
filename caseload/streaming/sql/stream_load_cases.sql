SELECT
  src_seq AS src_seq, nu_notific AS nu_notific, dt_sin_pri AS dt_sin_pri, sg_uf AS sg_uf,
  co_mun_res AS co_mun_res, nu_idade_n AS nu_idade_n, classi_fin AS classi_fin,
  evolucao AS evolucao, uti AS uti
FROM {{cleaned_export}}
