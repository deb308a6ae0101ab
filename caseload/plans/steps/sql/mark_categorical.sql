SELECT
  src_seq AS src_seq, sg_uf AS sg_uf, fab_cov_1 AS fab_cov_1,
  {{normalized: id_mn_resi}} AS id_mn_resi
FROM notifications
