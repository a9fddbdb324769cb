-- needs: csv_lines, feed_columns
-- The CSV files whose header names all the columns of their feed.
SELECT file_path, dataset, [lower(trim(field, ' ')) FOR field IN fields] AS header
FROM csv_lines JOIN feed_columns USING (dataset)
WHERE is_header AND list_has_all(header, expected)
