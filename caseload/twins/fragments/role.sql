CASE
  WHEN regexp_matches($1, {{date_names}}) THEN 'date'
  WHEN regexp_matches($1, '(?i)^(sg_|fab_)') THEN 'categorical'
  WHEN lower($1) IN ('nu_idade_n', 'obes_imc') THEN 'number'
  WHEN regexp_matches($1, {{flag_names}}) THEN 'flag'
  WHEN lower($1) IN ('cs_sexo', 'cs_raca', 'cs_escol_n', 'evolucao', 'classi_fin') THEN 'coded'
  WHEN lower($1) IN (
    'src_seq', 'qt_exames', 'export_year', 'rev_id', 'changed_at', 'received_at'
  ) THEN 'other'
  ELSE 'text'
END
