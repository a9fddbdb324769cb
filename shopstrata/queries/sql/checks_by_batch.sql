-- needs: bronze_faults, delivered_rows
SELECT batch_date, dataset, "check",
       coalesce(sum(n), 0)::BIGINT AS checked_rows,
       coalesce(sum(if(checked_key IS NULL, faults, (n > 1)::INTEGER)), 0)::BIGINT
           AS failed_records,
       failed_records / nullif(checked_rows, 0) AS failure_rate,
       if(failed_records = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT *, unnest((SELECT list(DISTINCT batch_date) FROM delivered_rows)) AS batch_date
    FROM (SELECT DISTINCT dataset, "check" FROM bronze_faults)
)
LEFT JOIN (
    SELECT * EXCLUDE (faulty), count(*) AS n, count(*) FILTER (faulty) AS faults
    FROM bronze_faults
    GROUP BY ALL
) USING (batch_date, dataset, "check")
GROUP BY batch_date, dataset, "check"
