SELECT
  src_seq AS src_seq, nu_notific AS nu_notific,
  nullif(co_mun_res, '') AS co_mun_res, nullif(co_mu_inte, '') AS co_mu_inte,
  nullif(co_uni_not, '') AS co_uni_not, nullif(dose_1_cov, '') AS dose_1_cov,
  nullif(dose_2_cov, '') AS dose_2_cov, nullif(dose_ref, '') AS dose_ref,
  nullif(dos_re_bi, '') AS dos_re_bi
FROM notifications
