SELECT src_seq, {{comorbidity_count}} AS total_comorbidades FROM stored_cases
