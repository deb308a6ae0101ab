date_trunc('month', $1)::DATE
