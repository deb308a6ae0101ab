CASE
  WHEN tp_idade IN ('1', '2') OR (tp_idade = '3' AND nu_idade_n <= 16) THEN 'pediatrico'
  WHEN tp_idade = '3' AND nu_idade_n <= 59 THEN 'adulto'
  ELSE 'idoso'
END
