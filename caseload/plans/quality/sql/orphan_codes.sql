SELECT column_name, code, count(*) AS row_count, min(src_seq) AS first_seq
FROM stored_cases UNPIVOT (code FOR column_name IN (co_mun_res, co_mu_inte, co_uni_not))
WHERE if(
  column_name = 'co_uni_not',
  code NOT IN (SELECT co_uni FROM health_units),
  code NOT IN (SELECT co_mun FROM municipalities)
)
GROUP BY ALL
