-- needs: silver_customers, silver_orders, silver_order_items
-- needs: future_orders, unknown_customers, unknown_orders
SELECT *, if(failed_records = 0, 'PASS', 'FAIL') AS status
FROM (
    SELECT 'Silver Customers', 'Duplicate customer_id', count(*)
    FROM (SELECT 1 FROM silver_customers GROUP BY customer_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'Silver Orders', 'Duplicate order_id', count(*)
    FROM (SELECT 1 FROM silver_orders GROUP BY order_id HAVING count(*) > 1)
    UNION ALL
    SELECT 'Silver Orders', 'Future order date', count(*) FROM future_orders
    UNION ALL
    SELECT 'Silver Orders', 'Invalid status', count(*)
    FROM silver_orders WHERE status NOT IN ('DELIVERED', 'CANCELLED')
    UNION ALL
    SELECT 'Silver Order Items', 'Invalid quantity', count(*)
    FROM silver_order_items WHERE (quantity > 0) IS NOT TRUE
    UNION ALL
    SELECT 'Silver Order Items', 'Invalid price', count(*)
    FROM silver_order_items WHERE (price >= 0) IS NOT TRUE
    UNION ALL
    SELECT 'Referential Integrity', 'Orders with unknown customer_id', count(*)
    FROM unknown_customers
    UNION ALL
    SELECT 'Referential Integrity', 'Items with unknown order_id', count(*) FROM unknown_orders
) counts (dataset, "check", failed_records)
