SELECT
  src_seq AS src_seq, nu_notific AS nu_notific, dt_notific AS dt_notific,
  dt_sin_pri AS dt_sin_pri, dt_nasc AS dt_nasc, dt_interna AS dt_interna,
  dt_entuti AS dt_entuti, dt_saiduti AS dt_saiduti, dt_evoluca AS dt_evoluca,
  dt_digita AS dt_digita, dose_1_cov AS dose_1_cov, dose_2_cov AS dose_2_cov,
  dose_ref AS dose_ref, dos_re_bi AS dos_re_bi, sg_uf AS sg_uf, fab_cov_1 AS fab_cov_1,
  co_mun_res AS co_mun_res, co_mu_inte AS co_mu_inte, co_uni_not AS co_uni_not,
  cs_sexo AS cs_sexo, cs_raca AS cs_raca, cs_escol_n AS cs_escol_n, evolucao AS evolucao,
  classi_fin AS classi_fin, nu_idade_n AS nu_idade_n, tp_idade AS tp_idade,
  obes_imc AS obes_imc, suport_ven AS suport_ven, pcr_resul AS pcr_resul,
  morb_desc AS morb_desc, cardiopati AS cardiopati, diabetes AS diabetes,
  pneumopati AS pneumopati, renal AS renal, obesidade AS obesidade, imunodepre AS imunodepre,
  hepatica AS hepatica, neurologic AS neurologic, hematologi AS hematologi,
  sind_down AS sind_down, febre AS febre, tosse AS tosse, garganta AS garganta,
  dispneia AS dispneia, desc_resp AS desc_resp, saturacao AS saturacao, diarreia AS diarreia,
  vomito AS vomito, dor_abd AS dor_abd, fadiga AS fadiga, perd_olft AS perd_olft,
  perd_pala AS perd_pala, outro_sin AS outro_sin, hospital AS hospital, uti AS uti,
  amostra AS amostra, fator_risc AS fator_risc, puerpera AS puerpera, asma AS asma,
  out_morbi AS out_morbi, vacina_cov AS vacina_cov, vacina AS vacina, mae_vac AS mae_vac,
  antiviral AS antiviral, trat_cov AS trat_cov, estrang AS estrang, pov_ct AS pov_ct,
  nosocomial AS nosocomial, surto_sg AS surto_sg, co_detec AS co_detec
FROM {{converted: notifications}}
