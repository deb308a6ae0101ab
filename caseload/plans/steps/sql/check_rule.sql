SELECT 'rule' AS check_name, 'hospital' AS column_name, count(*) AS violations, count(*) = 0 AS passed
FROM stored_cases
WHERE hospital IS NOT TRUE
