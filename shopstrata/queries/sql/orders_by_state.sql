-- needs: cleaned_rows
SELECT state, clean_order_id AS order_id, clean_customer_id AS customer_id,
       clean_order_date AS order_date, clean_status AS status
FROM cleaned_rows
WHERE dataset = 'orders' AND failed_column IS NULL
QUALIFY row_number() OVER (
    PARTITION BY state, clean_order_id ORDER BY clean_customer_id, clean_order_date, clean_status
) = 1
