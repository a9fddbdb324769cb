-- needs: new_files
SELECT file_path, dataset, processed_at FROM processed_raw_files
UNION ALL
SELECT file_path, dataset, TIMESTAMPTZ '2025-11-01 00:00:00+00' FROM new_files
