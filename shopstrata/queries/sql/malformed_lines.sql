-- needs: csv_lines, feed_columns
SELECT file_path, line_no, len(fields)::INTEGER AS field_count,
       if(len(fields) < len(expected), 'SHORT', 'LONG') AS problem, line
FROM csv_lines
JOIN feed_columns USING (dataset)
ANTI JOIN processed_raw_files USING (file_path)
WHERE NOT is_header AND len(fields) <> len(expected)
