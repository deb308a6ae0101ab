SELECT count(*) AS row_count FROM stored_cases WHERE uti
