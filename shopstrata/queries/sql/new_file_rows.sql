-- needs: csv_rows
SELECT * FROM csv_rows ANTI JOIN processed_raw_files USING (file_path)
