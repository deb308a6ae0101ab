WITH latest AS {{latest_messages}}
SELECT
  src_seq, NULL::BIGINT AS rev_id, nu_notific, dt_sin_pri, co_mun_res, classi_fin, evolucao, uti,
  diabetes
FROM stored_cases ANTI JOIN latest USING (nu_notific)
UNION ALL
SELECT NULL, rev_id, nu_notific, dt_sin_pri, co_mun_res, classi_fin, evolucao, uti, diabetes
FROM latest
WHERE tp_oper != 'D' AND hospital
