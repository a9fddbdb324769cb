-- needs: customers_by_state
SELECT * EXCLUDE (state) FROM customers_by_state WHERE state = 'all'
