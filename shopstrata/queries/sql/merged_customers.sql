-- needs: merged_rows
SELECT customer_id, name, city FROM merged_rows WHERE dataset = 'customers'
