SELECT src_seq AS src_seq, nu_idade_n AS raw, {{integer: nu_idade_n}} AS nu_idade_n FROM notifications
