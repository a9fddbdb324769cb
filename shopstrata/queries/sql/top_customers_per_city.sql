-- needs: customer_summary
SELECT city,
       row_number() OVER (PARTITION BY city ORDER BY total_revenue DESC, customer_id)::INTEGER
           AS position,
       customer_id, name, total_revenue,
       total_revenue / sum(total_revenue) OVER (PARTITION BY city) AS city_share
FROM customer_summary
WHERE total_revenue > 0
QUALIFY position <= 10
