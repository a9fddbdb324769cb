-- needs: merged_rows
SELECT order_id, customer_id, order_date, status FROM merged_rows WHERE dataset = 'orders'
