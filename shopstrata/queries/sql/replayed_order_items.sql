-- needs: replayed_rows
SELECT order_id, product, quantity, price, first_batch_date, batch_date AS last_batch_date
FROM replayed_rows
WHERE dataset = 'order_items'
