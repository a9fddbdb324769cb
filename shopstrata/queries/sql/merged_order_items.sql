-- needs: merged_rows
SELECT order_id, product, quantity, price FROM merged_rows WHERE dataset = 'order_items'
