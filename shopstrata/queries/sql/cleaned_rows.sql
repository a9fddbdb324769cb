-- needs: delivered_rows, earlier_rows, merged_rows, date_spellings, number_spellings
-- Bronze rows with their clean values and their first invalid field. The state of Bronze is 'all'
-- delivered rows, those 'before' the latest delivery, or the table 'after' merging that delivery.
SELECT b.*,
       trim(customer_id, ' ') AS clean_customer_id,
       regexp_replace(trim(name, ' '), '[ \t\n\v\f\r]+', ' ', 'g') AS clean_name,
       regexp_replace(trim(city, ' '), '[ \t\n\v\f\r]+', ' ', 'g') AS clean_city,
       trim(order_id, ' ') AS clean_order_id,
       parsed_date AS clean_order_date,
       upper(trim(status, ' ')) AS clean_status,
       trim(product, ' ') AS clean_product,
       trunc(q.number) AS clean_quantity,
       p.number AS clean_price,
       CASE
           WHEN dataset <> 'customers' AND (clean_order_id <> '') IS NOT TRUE THEN 'order_id'
           WHEN dataset = 'order_items' THEN CASE
               WHEN (clean_product <> '') IS NOT TRUE THEN 'product'
               WHEN (clean_quantity BETWEEN 1 AND 2147483647) IS NOT TRUE THEN 'quantity'
               WHEN (clean_price >= 0) IS NOT TRUE THEN 'price'
           END
           WHEN (clean_customer_id <> '') IS NOT TRUE THEN 'customer_id'
           WHEN dataset = 'orders' THEN CASE
               WHEN clean_order_date IS NULL THEN 'order_date'
               WHEN (clean_status IN ('DELIVERED', 'CANCELLED')) IS NOT TRUE THEN 'status'
           END
           WHEN (trim(clean_name, ' ') <> '') IS NOT TRUE THEN 'name'
           WHEN (trim(clean_city, ' ') <> '') IS NOT TRUE THEN 'city'
       END AS failed_column
FROM (
    SELECT 'all' AS state, * FROM delivered_rows
    UNION ALL BY NAME SELECT 'before' AS state, * FROM earlier_rows
    UNION ALL BY NAME SELECT 'after' AS state, * FROM merged_rows
) b
LEFT JOIN date_spellings ON date_text = trim(order_date, ' ')
LEFT JOIN number_spellings q ON q.spelling = trim(quantity, ' ')
LEFT JOIN number_spellings p ON p.spelling = trim(price, ' ')
