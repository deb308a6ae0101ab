SELECT
  nu_notific AS nu_notific, src_seq AS src_seq, dt_digita AS dt_digita, hospital AS hospital,
  uti AS uti, classi_fin AS classi_fin, evolucao AS evolucao, observa AS observa
FROM notifications
WHERE src_seq IN (SELECT min(src_seq) FROM notifications GROUP BY nu_notific)
