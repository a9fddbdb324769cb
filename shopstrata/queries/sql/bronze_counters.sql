-- needs: bronze_faults
SELECT dataset, "check",
       sum(n)::BIGINT AS checked_rows,
       sum(if(checked_key IS NULL, faults, (n > 1)::INTEGER))::BIGINT AS failed_records,
       if(failed_records = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT dataset, "check", checked_key, count(batch_date) AS n, count(*) FILTER (faulty) AS faults
    FROM bronze_faults
    GROUP BY ALL
)
GROUP BY dataset, "check"
