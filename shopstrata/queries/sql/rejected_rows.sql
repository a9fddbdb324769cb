-- needs: cleaned_rows
SELECT dataset, batch_date, failed_column,
       CASE
           WHEN fault IS NULL THEN 'MISSING'
           WHEN fault SIMILAR TO '[ \t\n\v\f\r]*' THEN 'BLANK'
           ELSE 'INVALID'
       END AS reason,
       customer_id, name, city, order_id, order_date, status, product, quantity, price
FROM (
    SELECT *,
           CASE failed_column
               WHEN 'customer_id' THEN customer_id WHEN 'name' THEN name WHEN 'city' THEN city
               WHEN 'order_id' THEN order_id WHEN 'order_date' THEN order_date
               WHEN 'status' THEN status WHEN 'product' THEN product
               WHEN 'quantity' THEN quantity WHEN 'price' THEN price
           END AS fault
    FROM cleaned_rows
    WHERE state = 'all' AND failed_column IS NOT NULL
)
