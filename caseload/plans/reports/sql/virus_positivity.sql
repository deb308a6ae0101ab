WITH tests AS (
  SELECT
    {{week: dt_sin_pri}} AS week_start,
    len(list_filter(
      [pcr_sars2, pcr_flu, pcr_vsr, pcr_rino, pcr_adeno, pcr_metap], lambda mark: mark = '1'
    )) AS viruses,
    pcr_sars2, pcr_flu, pcr_vsr, pcr_rino, pcr_adeno, pcr_metap
  FROM {{cleaned_export}}
  WHERE dt_sin_pri IS NOT NULL AND pcr_resul IN ('1', '2')
)
SELECT
  week_start,
  lower(marker) AS virus,
  count(*) AS tested,
  count(*) FILTER (mark = '1') AS positive,
  count(*) FILTER (mark = '1' AND viruses >= 2) AS coinfected,
  positive / tested AS positivity
FROM tests UNPIVOT INCLUDE NULLS (mark FOR marker IN (COLUMNS('(?i)^pcr_')))
GROUP BY week_start, marker
