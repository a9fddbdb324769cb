-- needs: basket_items
-- Each step extends the frequent sets of every basket by one greater product.
WITH RECURSIVE totals AS (
    SELECT count(DISTINCT order_id) AS baskets, greatest(5, (baskets + 999) // 1000) AS needed
    FROM basket_items
),
sets (order_id, products) AS (
    SELECT order_id, [product]
    FROM basket_items
    QUALIFY count(*) OVER (PARTITION BY product) >= (SELECT needed FROM totals)
    UNION ALL
    SELECT order_id, list_append(products, product)
    FROM sets JOIN basket_items USING (order_id)
    WHERE product > products[-1]
    QUALIFY count(*) OVER (PARTITION BY products, product) >= (SELECT needed FROM totals)
)
SELECT array_to_string(products, ' | ') AS product_set, len(products)::INTEGER AS set_size,
       count(*) AS baskets, count(*) / (SELECT baskets FROM totals) AS support
FROM sets
GROUP BY products
