-- needs: csv_rows
WITH contents AS (
    SELECT file_path, dataset, count(*) AS row_count,
           list_sort(list(
               [customer_id, name, city, order_id, order_date, status, product, quantity, price]
           )) AS all_rows,
           file_path IN (SELECT file_path FROM processed_raw_files) AS recorded
    FROM csv_rows
    GROUP BY file_path, dataset
)
SELECT file_path, dataset, first(file_path) OVER copies AS original_path, row_count, recorded
FROM contents JOIN landing_files USING (file_path)
WINDOW copies AS (PARTITION BY dataset, all_rows ORDER BY NOT recorded, modified_at, file_path)
QUALIFY file_path <> original_path
