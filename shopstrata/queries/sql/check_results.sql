-- needs: bronze_checks, silver_checks
SELECT *, row_number() OVER (ORDER BY status = 'FAIL', dataset, "check")::INTEGER AS position
FROM (FROM bronze_checks UNION ALL FROM silver_checks)
