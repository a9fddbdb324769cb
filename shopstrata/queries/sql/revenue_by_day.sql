-- needs: order_summary
SELECT *,
       round(sum(revenue) OVER (ORDER BY order_date RANGE INTERVAL 6 DAYS PRECEDING), 2)
           AS revenue_7d
FROM (
    SELECT order_date,
           count(*) AS orders,
           count(*) FILTER (status = 'CANCELLED') AS cancelled_orders,
           count(DISTINCT customer_id) AS customers,
           round(sum(if(status = 'DELIVERED', order_value, 0)), 2) AS revenue
    FROM order_summary
    GROUP BY ALL
)
