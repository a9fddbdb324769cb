-- needs: order_summary, customer_summary
SELECT customer_id,
       if(total_orders IS NULL, 'UNKNOWN_CUSTOMER', 'ORDERS_WITHOUT_LINES') AS cause,
       count(order_id) AS summary_orders,
       round(coalesce(sum(order_value) FILTER (status = 'DELIVERED'), 0), 2) AS summary_revenue,
       total_orders, total_revenue
FROM order_summary FULL JOIN customer_summary USING (customer_id)
GROUP BY ALL
HAVING total_orders IS NULL OR total_orders > count(order_id)
