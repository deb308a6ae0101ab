WITH loaded AS {{cleaned_export}},
checked AS (
  SELECT check_name, column_name, CASE WHEN kept THEN violations END AS violations
  FROM {{standard_checks: loaded}} JOIN {{column_decisions}} USING (column_name)
)
SELECT *, violations IS NOT DISTINCT FROM 0 AS passed FROM checked
