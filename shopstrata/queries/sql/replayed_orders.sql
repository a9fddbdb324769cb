-- needs: replayed_rows
SELECT order_id, customer_id, order_date, status FROM replayed_rows WHERE dataset = 'orders'
