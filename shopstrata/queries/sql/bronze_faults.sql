-- needs: cleaned_rows
-- Each of the 13 checks beside every row of its feed, or beside nulls if the feed has none.
SELECT label AS dataset, "check", batch_date,
       if("check" LIKE 'Duplicate %', [merge_key], NULL) AS checked_key,
       batch_date IS NOT NULL AND CASE "check"
           WHEN 'NULL customer_id' THEN customer_id IS NULL
           WHEN 'NULL name' THEN name IS NULL
           WHEN 'NULL city' THEN city IS NULL
           WHEN 'NULL order_id' THEN order_id IS NULL
           WHEN 'NULL order_date' THEN order_date IS NULL
           WHEN 'NULL product' THEN product IS NULL
           WHEN 'Invalid status' THEN clean_status NOT IN ('DELIVERED', 'CANCELLED')
           WHEN 'Invalid quantity' THEN (clean_quantity BETWEEN 1 AND 2147483647) IS NOT TRUE
           WHEN 'Invalid price' THEN (clean_price >= 0) IS NOT TRUE
       END AS faulty
FROM (
    SELECT 'customers' AS dataset, 'Bronze Customers' AS label,
           unnest(['NULL customer_id', 'Duplicate customer_id', 'NULL name', 'NULL city'])
               AS "check"
    UNION ALL
    SELECT 'orders', 'Bronze Orders', unnest([
        'NULL order_id', 'Duplicate order_id', 'NULL customer_id', 'NULL order_date',
        'Invalid status'
    ])
    UNION ALL
    SELECT 'order_items', 'Bronze Order Items',
           unnest(['NULL order_id', 'NULL product', 'Invalid quantity', 'Invalid price'])
)
LEFT JOIN (FROM cleaned_rows WHERE state = 'all') USING (dataset)
