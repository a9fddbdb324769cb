-- needs: feed_columns, csv_files, new_files
SELECT f.dataset,
       count(c.file_path) AS csv_files,
       count(n.file_path) AS new_files,
       count(l.file_path) - count(c.file_path) AS ignored_files,
       CASE
           WHEN count(c.file_path) = 0 THEN 'MISSING'
           WHEN count(n.file_path) = 0 THEN 'UP_TO_DATE'
           ELSE 'PENDING'
       END AS state
FROM feed_columns f
LEFT JOIN landing_files l ON starts_with(l.file_path, f.dataset || '/')
LEFT JOIN csv_files c ON c.file_path = l.file_path
LEFT JOIN new_files n ON n.file_path = l.file_path
GROUP BY f.dataset
