-- needs: silver_orders
SELECT customer_id,
       count(DISTINCT order_id) AS total_orders,
       count(*) FILTER (status = 'DELIVERED') AS delivered_orders,
       count(*) FILTER (status = 'CANCELLED') AS cancelled_orders
FROM silver_orders
GROUP BY ALL
