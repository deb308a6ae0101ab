SELECT
  rev_id AS rev_id, received_at::DATE AS received_day,
  changed_at AS changed_at, tp_oper AS tp_oper, nu_notific AS nu_notific,
  dt_sin_pri AS dt_sin_pri, nu_idade_n AS nu_idade_n, classi_fin AS classi_fin,
  evolucao AS evolucao, hospital AS hospital
FROM {{messages}}
