SELECT src_seq, {{comorbidity_count}} AS total_comorbidades, {{bucket}} AS n_comorbidades
FROM stored_cases
