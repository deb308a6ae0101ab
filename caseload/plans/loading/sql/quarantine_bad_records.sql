SELECT
  src_seq AS src_seq, nu_notific AS nu_notific,
  concat_ws(
    ',',
    CASE WHEN coalesce({{stripped: nu_notific}}, '') = '' THEN 'no_key' END,
    CASE WHEN dt_sin_pri IS NOT NULL AND {{date: dt_sin_pri}} IS NULL THEN 'bad_onset' END,
    CASE WHEN nu_idade_n IS NOT NULL AND {{integer: nu_idade_n}} IS NULL THEN 'bad_age' END,
    CASE WHEN hospital NOT IN ('1', '2', '9') THEN 'bad_hospital' END,
    CASE WHEN evolucao NOT IN ('1', '2', '3', '9') THEN 'bad_outcome' END,
    CASE WHEN classi_fin NOT IN ('1', '2', '3', '4', '5') THEN 'bad_diagnosis' END
  ) AS reasons
FROM notifications
WHERE reasons != ''
