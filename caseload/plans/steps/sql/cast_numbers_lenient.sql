SELECT src_seq AS src_seq, nu_idade_n, obes_imc FROM {{converted: notifications}}
