-- needs: orders_by_state, order_items_by_state
SELECT state, order_id, customer_id, order_date, status,
       sum(quantity)::BIGINT AS total_items, round(sum(quantity * price), 2) AS order_value
FROM orders_by_state JOIN order_items_by_state USING (state, order_id)
GROUP BY ALL
