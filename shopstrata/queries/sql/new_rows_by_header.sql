-- needs: csv_lines, csv_headers
SELECT dataset, file_path,
       nullif(fields[list_position(header, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(header, 'name')], '') AS name,
       nullif(fields[list_position(header, 'city')], '') AS city,
       nullif(fields[list_position(header, 'order_id')], '') AS order_id,
       nullif(fields[list_position(header, 'order_date')], '') AS order_date,
       nullif(fields[list_position(header, 'status')], '') AS status,
       nullif(fields[list_position(header, 'product')], '') AS product,
       nullif(fields[list_position(header, 'quantity')], '') AS quantity,
       nullif(fields[list_position(header, 'price')], '') AS price
FROM csv_lines
JOIN csv_headers USING (file_path, dataset)
ANTI JOIN processed_raw_files USING (file_path)
WHERE NOT is_header
