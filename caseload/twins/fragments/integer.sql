CASE WHEN regexp_full_match($1::VARCHAR, '[+-]?\d+') THEN try_cast($1 AS INTEGER) END
