CASE WHEN 100 * count($1) OVER () >= 30 * count(*) OVER () THEN $1 END AS $1
