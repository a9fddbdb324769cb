-- needs: csv_lines, feed_columns
SELECT dataset, file_path,
       nullif(fields[list_position(expected, 'customer_id')], '') AS customer_id,
       nullif(fields[list_position(expected, 'name')], '') AS name,
       nullif(fields[list_position(expected, 'city')], '') AS city,
       nullif(fields[list_position(expected, 'order_id')], '') AS order_id,
       nullif(fields[list_position(expected, 'order_date')], '') AS order_date,
       nullif(fields[list_position(expected, 'status')], '') AS status,
       nullif(fields[list_position(expected, 'product')], '') AS product,
       nullif(fields[list_position(expected, 'quantity')], '') AS quantity,
       nullif(fields[list_position(expected, 'price')], '') AS price
FROM csv_lines JOIN feed_columns USING (dataset)
WHERE NOT is_header
