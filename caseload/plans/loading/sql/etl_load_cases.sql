SELECT
  src_seq AS src_seq,
  {{if_kept: nu_notific}}, {{if_kept: dt_sin_pri}}, {{if_kept: dt_interna}},
  {{if_kept: dose_1_cov}}, {{if_kept: sg_uf}}, {{if_kept: fab_cov_1}}, {{if_kept: co_mun_res}},
  {{if_kept: id_mn_resi}}, {{if_kept: nu_idade_n}}, {{if_kept: tp_idade}}, {{if_kept: obes_imc}},
  {{if_kept: cs_sexo}}, {{if_kept: cs_raca}}, {{if_kept: cs_escol_n}}, {{if_kept: classi_fin}},
  {{if_kept: evolucao}}, hospital AS hospital, {{if_kept: uti}}, {{if_kept: diabetes}},
  renal AS renal
FROM {{cleaned_export}}
