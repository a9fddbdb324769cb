-- needs: valid_customers
WITH RECURSIVE accounts AS (
    SELECT DISTINCT customer_id, [
        translate(trim(part, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
        FOR part IN [name, city]
    ] AS holder
    FROM valid_customers
    WHERE state = 'all'
),
spokes AS (SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY holder) AS b FROM accounts),
links AS (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes),
reached (origin, customer_id) AS (
    SELECT a, a FROM links GROUP BY a HAVING min(b) = a
    UNION
    SELECT origin, b FROM reached JOIN links ON a = customer_id
)
SELECT *, count(*) OVER (PARTITION BY group_id) AS group_size
FROM (SELECT customer_id, min(origin) AS group_id FROM reached GROUP BY ALL)
