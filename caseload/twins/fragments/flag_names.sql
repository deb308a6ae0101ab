('(?i)^(cardiopati|diabetes|pneumopati|renal|obesidade|imunodepre|hepatica|neurologic|hematologi|'
  || 'sind_down|febre|tosse|garganta|dispneia|desc_resp|saturacao|diarreia|vomito|dor_abd|fadiga|'
  || 'perd_olft|perd_pala|outro_sin|hospital|uti|amostra|fator_risc|puerpera|asma|out_morbi|'
  || 'vacina_cov|vacina|mae_vac|antiviral|trat_cov|estrang|pov_ct|nosocomial|surto_sg|co_detec)$')
