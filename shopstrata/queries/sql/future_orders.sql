-- needs: silver_orders
SELECT *, (order_date - DATE '2025-10-01')::INTEGER AS days_ahead
FROM silver_orders
WHERE order_date > DATE '2025-10-01'
