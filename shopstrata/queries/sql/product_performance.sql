-- needs: order_lines
SELECT *, rank() OVER (ORDER BY revenue DESC) AS revenue_rank
FROM (
    SELECT product,
           count(DISTINCT order_id) FILTER (status = 'DELIVERED') AS orders,
           count(DISTINCT customer_id) FILTER (status = 'DELIVERED') AS customers,
           sum(if(status = 'DELIVERED', quantity, 0))::BIGINT AS units,
           sum(if(status = 'CANCELLED', quantity, 0))::BIGINT AS cancelled_units,
           round(sum(if(status = 'DELIVERED', line_amount, 0)), 2) AS revenue
    FROM order_lines
    GROUP BY ALL
)
