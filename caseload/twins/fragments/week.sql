($1 - dayofweek($1)::INTEGER)
