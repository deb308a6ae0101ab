SELECT src_seq, co_mun_res, classi_fin, nu_idade_n, tp_idade, uti, evolucao FROM stored_cases
