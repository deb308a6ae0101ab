FROM {{column_decisions}}
