count(*) FILTER (uti) / count(*)
