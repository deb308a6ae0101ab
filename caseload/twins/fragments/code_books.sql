(VALUES
  ('cs_sexo', '1', 'masculino'), ('cs_sexo', '2', 'feminino'),
  ('cs_raca', '1', 'branca'), ('cs_raca', '2', 'preta'), ('cs_raca', '3', 'amarela'),
  ('cs_raca', '4', 'parda'), ('cs_raca', '5', 'indígena'),
  ('cs_escol_n', '0', 'Sem escolaridade/Analfabeto'),
  ('cs_escol_n', '1', 'Fundamental 1º ciclo (1ª a 5ª série)'),
  ('cs_escol_n', '2', 'Fundamental 2º ciclo (6ª a 9ª série)'),
  ('cs_escol_n', '3', 'Médio (1º ao 3º ano)'),
  ('cs_escol_n', '4', 'Superior'),
  ('cs_escol_n', '5', 'Não se aplica'),
  ('evolucao', '1', 'Cura'), ('evolucao', '2', 'Óbito'), ('evolucao', '3', 'Óbito por outras causas'),
  ('classi_fin', '1', 'SRAG por influenza'),
  ('classi_fin', '2', 'SRAG por outro vírus respiratório'),
  ('classi_fin', '3', 'SRAG por outro agente etiológico'),
  ('classi_fin', '4', 'SRAG não especificado'),
  ('classi_fin', '5', 'SRAG por covid-19')
) AS book(field, code, label)
