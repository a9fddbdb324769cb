-- needs: csv_files, csv_lines, feed_columns
SELECT file_path, dataset,
       CASE
           WHEN header IS NULL THEN 'EMPTY'
           WHEN header = expected THEN 'OK'
           WHEN list_sort(header) = list_sort(expected) THEN 'REORDERED'
           ELSE 'MISMATCH'
       END AS verdict,
       len([c FOR c IN expected IF list_contains(header, c) IS NOT TRUE])::INTEGER
           AS missing_columns,
       coalesce(len([h FOR h IN header IF NOT list_contains(expected, h)]), 0)::INTEGER
           AS unknown_columns
FROM csv_files
JOIN feed_columns USING (dataset)
LEFT JOIN (
    SELECT file_path, [lower(trim(field, ' ')) FOR field IN fields] AS header
    FROM csv_lines
    WHERE is_header
) USING (file_path)
