-- needs: csv_files
SELECT file_path, count(processed_at) AS ledger_rows,
       CASE
           WHEN count(processed_at) = 0 THEN 'NEW'
           WHEN count(modified_at) = 0 THEN 'GONE'
           WHEN max(modified_at) > max(processed_at) THEN 'CHANGED'
           ELSE 'PROCESSED'
       END AS state
FROM (SELECT file_path FROM csv_files UNION SELECT file_path FROM processed_raw_files)
LEFT JOIN landing_files USING (file_path)
LEFT JOIN processed_raw_files USING (file_path)
GROUP BY file_path
