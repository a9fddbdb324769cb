WITH statuses AS (
    SELECT trim(order_id, ' ') AS id, batch_date, min(upper(trim(status, ' '))) AS word
    FROM raw_orders
    WHERE trim(order_id, ' ') <> '' AND trim(status, ' ') <> ''
    GROUP BY ALL
)
SELECT earlier.word AS from_status, later.word AS to_status,
       count(*) AS transitions,
       count(DISTINCT later.id) AS orders,
       avg(later.batch_date - earlier.batch_date) AS mean_days
FROM statuses later
ASOF JOIN statuses earlier ON later.id = earlier.id AND later.batch_date > earlier.batch_date
GROUP BY ALL
