SELECT
  classi_fin,
  symptom,
  count(*) FILTER (answer) AS present,
  count(*) FILTER (NOT answer) AS absent,
  count(*) FILTER (answer IS NULL) AS not_recorded,
  present / count(*) AS prevalence,
  avg(answer::INTEGER) AS prevalence_known
FROM stored_cases UNPIVOT INCLUDE NULLS (answer FOR symptom IN (
  febre, tosse, garganta, dispneia, desc_resp, saturacao, diarreia, vomito, dor_abd, fadiga,
  perd_olft, perd_pala, outro_sin
))
GROUP BY classi_fin, symptom
