-- needs: silver_orders, silver_order_items
SELECT order_id, count(*) AS line_count, round(sum(quantity * price), 2) AS lost_value,
       if(order_id IN (SELECT trim(order_id, ' ') FROM raw_orders),
          'REJECTED', 'NEVER_DELIVERED') AS cause
FROM silver_order_items ANTI JOIN silver_orders USING (order_id)
GROUP BY order_id
