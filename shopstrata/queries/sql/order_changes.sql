-- needs: order_summary_by_state
SELECT order_id,
       CASE WHEN o.state IS NULL THEN 'INSERT' WHEN n.state IS NULL THEN 'DELETE' ELSE 'UPDATE' END
           AS change_type,
       coalesce(n.customer_id, o.customer_id) AS customer_id,
       coalesce(n.order_date, o.order_date) AS order_date,
       coalesce(n.status, o.status) AS status,
       coalesce(n.total_items, o.total_items) AS total_items,
       coalesce(n.order_value, o.order_value) AS order_value,
       round(coalesce(n.order_value, 0) - coalesce(o.order_value, 0), 2) AS value_change
FROM (FROM order_summary_by_state WHERE state = 'before') o
FULL JOIN (FROM order_summary_by_state WHERE state = 'after') n USING (order_id)
WHERE (o.customer_id, o.order_date, o.status, o.total_items, o.order_value)
    IS DISTINCT FROM (n.customer_id, n.order_date, n.status, n.total_items, n.order_value)
