-- needs: silver_orders, silver_order_items
SELECT *, quantity * price AS line_amount
FROM silver_orders JOIN silver_order_items USING (order_id)
