SELECT src_seq AS src_seq, cs_sexo, cs_raca, cs_escol_n, evolucao, classi_fin
FROM {{converted: notifications}}
