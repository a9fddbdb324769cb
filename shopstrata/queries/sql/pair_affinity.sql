-- needs: basket_items
WITH counted AS (SELECT *, count(*) OVER (PARTITION BY product) AS n FROM basket_items)
SELECT a.product AS product_a, b.product AS product_b,
       count(*) AS baskets, a.n AS baskets_a, b.n AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM basket_items) / (a.n * b.n) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.product < b.product
GROUP BY a.product, b.product, a.n, b.n
HAVING count(*) >= 5
