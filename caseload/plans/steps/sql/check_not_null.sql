WITH typed AS {{converted: notifications}}
SELECT *, violations = 0 AS passed FROM {{standard_checks: typed}} WHERE check_name = 'not_null'
