SELECT src_seq AS src_seq, obes_imc AS raw, {{real: obes_imc}} AS obes_imc FROM notifications
