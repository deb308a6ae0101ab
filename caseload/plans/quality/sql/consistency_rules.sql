WITH verdicts AS (
  FROM (
    SELECT
      src_seq,
      hospital AS admitted,
      dt_nasc <= dt_sin_pri AS birth_onset,
      dt_sin_pri <= dt_notific AS onset_notification,
      dt_interna <= dt_evoluca AS admission_outcome,
      dt_entuti <= dt_saiduti AS icu_dates,
      dose_1_cov <= dose_2_cov AS dose_order,
      nu_idade_n >= 0 AND nu_idade_n <= 120 AS age_range
    FROM stored_cases
  ) UNPIVOT INCLUDE NULLS (verdict FOR rule IN (COLUMNS(* EXCLUDE src_seq)))
),
rules AS (
  SELECT unnest([
    'admitted', 'birth_onset', 'onset_notification', 'admission_outcome', 'icu_dates', 'dose_order',
    'age_range'
  ]) AS rule
)
SELECT
  rule,
  count(*) FILTER (verdict) AS holds,
  count(*) FILTER (NOT verdict) AS broken,
  count(src_seq) - count(verdict) AS undecided,
  broken = 0 AS passed,
  broken + undecided = 0 AS passed_strict,
  min(src_seq) FILTER (NOT verdict) AS first_broken
FROM rules LEFT JOIN verdicts USING (rule)
GROUP BY rule
