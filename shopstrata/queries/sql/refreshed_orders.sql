-- needs: orders_by_state
SELECT * EXCLUDE (state) FROM orders_by_state WHERE state = 'after'
