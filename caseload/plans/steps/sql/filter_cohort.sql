SELECT src_seq, nu_notific, classi_fin, co_mun_res FROM {{covid_cases}} WHERE co_mun_res = '261160'
