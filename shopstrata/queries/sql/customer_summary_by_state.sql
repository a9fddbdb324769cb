-- needs: customers_by_state, orders_by_state, order_items_by_state
SELECT state, customer_id, name, city,
       count(DISTINCT order_id) AS total_orders,
       count(DISTINCT order_id) FILTER (status = 'DELIVERED') AS delivered_orders,
       count(DISTINCT order_id) FILTER (status = 'CANCELLED') AS cancelled_orders,
       round(coalesce(sum(quantity * price) FILTER (status = 'DELIVERED'), 0), 2) AS total_revenue
FROM customers_by_state
LEFT JOIN orders_by_state USING (state, customer_id)
LEFT JOIN order_items_by_state USING (state, order_id)
GROUP BY ALL
