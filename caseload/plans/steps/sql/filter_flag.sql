SELECT src_seq, nu_notific, hospital, uti FROM stored_cases WHERE hospital
