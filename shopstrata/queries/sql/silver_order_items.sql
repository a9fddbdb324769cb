-- needs: order_items_by_state
SELECT * EXCLUDE (state) FROM order_items_by_state WHERE state = 'all'
