SELECT
  nu_notific AS nu_notific, rev_id AS rev_id, changed_at AS changed_at, dt_sin_pri AS dt_sin_pri,
  co_mun_res AS co_mun_res, classi_fin AS classi_fin, evolucao AS evolucao, uti AS uti
FROM {{latest_messages}}
WHERE tp_oper != 'D' AND hospital
