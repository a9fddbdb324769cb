-- needs: csv_files
SELECT file_path, dataset, row_number() OVER (PARTITION BY dataset ORDER BY file_path) AS position
FROM csv_files ANTI JOIN processed_raw_files USING (file_path)
