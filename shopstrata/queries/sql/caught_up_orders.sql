WITH held AS (FROM raw_orders QUALIFY batch_date = min(batch_date) OVER ()),
winners AS (
    FROM (FROM raw_orders QUALIFY batch_date > min(batch_date) OVER ())
    QUALIFY order_id IS NULL OR row_number() OVER (
        PARTITION BY order_id
        ORDER BY batch_date DESC, customer_id NULLS LAST, order_date NULLS LAST, status NULLS LAST
    ) = 1
)
SELECT * EXCLUDE (batch_date) FROM held ANTI JOIN winners USING (order_id)
UNION ALL
SELECT w.* EXCLUDE (batch_date) FROM winners w LEFT JOIN held USING (order_id)
