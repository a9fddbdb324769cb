-- needs: silver_order_items
SELECT *, median(price) OVER (PARTITION BY product) AS median_price
FROM silver_order_items
QUALIFY median_price > 0 AND price > 10 * median_price
