-- needs: valid_customers
WITH per_delivery AS (
    FROM valid_customers
    WHERE state = 'all'
    QUALIFY row_number() OVER (PARTITION BY customer_id, batch_date ORDER BY name, city) = 1
),
starts AS (
    FROM per_delivery
    QUALIFY [name, city]
        IS DISTINCT FROM lag([name, city]) OVER (PARTITION BY customer_id ORDER BY batch_date)
)
SELECT customer_id, row_number() OVER timeline::INTEGER AS version, name, city,
       batch_date AS valid_from, lead(batch_date) OVER timeline AS valid_to
FROM starts
WINDOW timeline AS (PARTITION BY customer_id ORDER BY batch_date)
