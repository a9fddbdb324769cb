-- Every delivery merged in its turn. CSV can't tell empty text from null.
WITH landed AS (
    SELECT nullif(COLUMNS(* EXCLUDE (batch_date)), ''), batch_date FROM raw_customers
),
inserted AS (
    SELECT * EXCLUDE (batch_date) FROM landed
    QUALIFY customer_id IS NULL OR batch_date = min(batch_date) OVER (PARTITION BY customer_id)
),
last_update AS (
    SELECT * EXCLUDE (batch_date)
    FROM (FROM landed QUALIFY count(*) OVER (PARTITION BY customer_id, batch_date) = 1)
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY customer_id)
)
SELECT last_update.* FROM last_update JOIN inserted USING (customer_id)
UNION ALL
FROM inserted ANTI JOIN last_update USING (customer_id)
