-- needs: cleaned_rows, silver_customers, silver_orders, silver_order_items
SELECT dataset,
       count(state) AS bronze_rows,
       count(failed_column) AS rejected_rows,
       count(state) - count(failed_column) - silver_rows AS duplicate_rows,
       silver_rows
FROM (
    SELECT 'customers' AS dataset, count(*) AS silver_rows FROM silver_customers
    UNION ALL SELECT 'orders', count(*) FROM silver_orders
    UNION ALL SELECT 'order_items', count(*) FROM silver_order_items
)
LEFT JOIN (FROM cleaned_rows WHERE state = 'all') USING (dataset)
GROUP BY dataset, silver_rows
