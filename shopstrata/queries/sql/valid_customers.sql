-- needs: cleaned_rows
SELECT state, batch_date, clean_customer_id AS customer_id, clean_name AS name, clean_city AS city
FROM cleaned_rows
WHERE dataset = 'customers' AND failed_column IS NULL
