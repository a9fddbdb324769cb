-- needs: csv_lines
SELECT file_path, dataset, count(*) AS row_count, count(*) FILTER (fields[1] = '') AS null_key_rows
FROM csv_lines
WHERE NOT is_header
GROUP BY ALL
