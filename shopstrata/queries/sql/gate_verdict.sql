-- needs: failed_checks
SELECT if(count(*) = 0, 'PASS', 'FAIL') AS gate,
       21::BIGINT AS total_checks,
       count(*) AS failed_checks,
       coalesce(sum(failed_records), 0)::BIGINT AS failed_records,
       coalesce(string_agg(dataset || ': ' || "check", '; ' ORDER BY dataset, "check"), '')
           AS failures
FROM failed_checks
