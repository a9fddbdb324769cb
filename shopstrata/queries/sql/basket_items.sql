-- needs: order_lines
SELECT DISTINCT order_id, product FROM order_lines WHERE status = 'DELIVERED'
