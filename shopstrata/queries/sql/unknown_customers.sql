-- needs: silver_customers, silver_orders
SELECT customer_id, count(*) AS orders, min(order_date) AS first_order_date,
       if(customer_id IN (SELECT trim(customer_id, ' ') FROM raw_customers),
          'REJECTED', 'NEVER_DELIVERED') AS cause
FROM silver_orders ANTI JOIN silver_customers USING (customer_id)
GROUP BY customer_id
