-- needs: order_summary_by_state
SELECT * EXCLUDE (state) FROM order_summary_by_state WHERE state = 'all'
