-- needs: order_summary_by_state, order_changes
SELECT date_trunc('month', order_date)::DATE AS order_month,
       count(*) FILTER (state = 'after') AS orders,
       sum(if(state = 'after', total_items, 0))::BIGINT AS total_items,
       round(sum(if(state = 'after', order_value, 0)), 2) AS order_value,
       bool_or(order_id IN (SELECT order_id FROM order_changes)) AS rewritten
FROM order_summary_by_state
WHERE state IN ('before', 'after')
GROUP BY ALL
