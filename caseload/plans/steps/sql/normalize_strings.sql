SELECT
  src_seq AS src_seq, nu_notific AS nu_notific, co_mun_res AS co_mun_res,
  id_mn_resi AS id_mn_resi, morb_desc AS morb_desc, observa AS observa,
  lote_1_cov AS lote_1_cov, campo_01 AS campo_01, sg_uf AS sg_uf, fab_cov_1 AS fab_cov_1,
  qt_exames AS qt_exames
FROM {{converted_and_normalized: notifications}}
