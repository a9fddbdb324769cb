-- needs: order_lines
SELECT customer_id, round(sum(line_amount), 2) AS total_revenue
FROM order_lines
WHERE status = 'DELIVERED'
GROUP BY ALL
