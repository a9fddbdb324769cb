-- needs: valid_customers
SELECT * EXCLUDE (batch_date)
FROM valid_customers
QUALIFY row_number() OVER (PARTITION BY state, customer_id ORDER BY name, city) = 1
