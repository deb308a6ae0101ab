SELECT
  src_seq AS src_seq, nu_notific AS nu_notific, amostra AS amostra, antiviral AS antiviral,
  asma AS asma, ave_suino AS ave_suino, cardiopati AS cardiopati, classi_fin AS classi_fin,
  co_mun_res AS co_mun_res, co_mu_inte AS co_mu_inte, co_uni_not AS co_uni_not,
  cs_escol_n AS cs_escol_n, cs_raca AS cs_raca, cs_sexo AS cs_sexo, desc_resp AS desc_resp,
  diabetes AS diabetes, diarreia AS diarreia, dispneia AS dispneia, dor_abd AS dor_abd,
  dose_1_cov AS dose_1_cov, dose_2_cov AS dose_2_cov, dose_ref AS dose_ref,
  dt_digita AS dt_digita, dt_entuti AS dt_entuti, dt_evoluca AS dt_evoluca,
  dt_interna AS dt_interna, dt_nasc AS dt_nasc, dt_notific AS dt_notific,
  dt_rt_vgm AS dt_rt_vgm, dt_saiduti AS dt_saiduti, dt_sin_pri AS dt_sin_pri,
  estrang AS estrang, evolucao AS evolucao, fab_cov_1 AS fab_cov_1, fadiga AS fadiga,
  fator_risc AS fator_risc, febre AS febre, garganta AS garganta, hematologi AS hematologi,
  hepatica AS hepatica, hospital AS hospital, imunodepre AS imunodepre, mae_vac AS mae_vac,
  morb_desc AS morb_desc, neurologic AS neurologic, nosocomial AS nosocomial,
  nu_idade_n AS nu_idade_n, obesidade AS obesidade, obes_imc AS obes_imc,
  outro_sin AS outro_sin, out_morbi AS out_morbi, pcr_resul AS pcr_resul,
  perd_olft AS perd_olft, perd_pala AS perd_pala, pneumopati AS pneumopati,
  puerpera AS puerpera, renal AS renal, saturacao AS saturacao, sg_uf AS sg_uf,
  sind_down AS sind_down, suport_ven AS suport_ven, surto_sg AS surto_sg, tosse AS tosse,
  tp_idade AS tp_idade, uti AS uti, vacina AS vacina, vacina_cov AS vacina_cov, vomito AS vomito
FROM legacy_notifications
