-- needs: customer_summary_by_state
SELECT * EXCLUDE (state) FROM customer_summary_by_state WHERE state = 'all'
