SELECT *, violations = 0 AS passed FROM {{standard_checks: stored_cases}}
