WITH ids (relation, id, first_seen, arrived) AS (
    SELECT 'orders_to_customers', trim(o.customer_id, ' '), min(o.batch_date), min(c.batch_date)
    FROM raw_orders o
    LEFT JOIN (SELECT DISTINCT customer_id, batch_date FROM raw_customers) c
        ON trim(c.customer_id, ' ') = trim(o.customer_id, ' ')
    GROUP BY ALL
    UNION ALL
    SELECT 'items_to_orders', trim(i.order_id, ' '), min(i.batch_date), min(o.batch_date)
    FROM raw_order_items i
    LEFT JOIN (SELECT DISTINCT order_id, batch_date FROM raw_orders) o
        ON trim(o.order_id, ' ') = trim(i.order_id, ' ')
    GROUP BY ALL
)
SELECT relation, first_seen,
       count(*) FILTER (arrived <= first_seen) AS on_time_keys,
       count(*) FILTER (arrived > first_seen) AS late_keys,
       count(*) FILTER (arrived IS NULL) AS missing_keys,
       max(arrived - first_seen) FILTER (arrived > first_seen)::INTEGER AS max_wait_days
FROM ids
WHERE id <> ''
GROUP BY ALL
