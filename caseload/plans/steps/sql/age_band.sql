SELECT src_seq, nu_idade_n, tp_idade, {{age_band}} AS grupo_risco FROM stored_cases
