-- needs: bronze_counters
SELECT * EXCLUDE (checked_rows) FROM bronze_counters
