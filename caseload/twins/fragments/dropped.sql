(SELECT coalesce(list(column_name), []) FROM {{column_decisions}} WHERE NOT kept)
