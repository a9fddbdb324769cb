-- needs: order_summary, silver_customers
SELECT CASE grouping(city, order_month) WHEN 0 THEN 'CITY_MONTH' WHEN 1 THEN 'CITY' ELSE 'TOTAL' END
           AS level,
       city, order_month,
       count(*) AS orders,
       count(DISTINCT customer_id) AS customers,
       round(sum(if(status = 'DELIVERED', order_value, 0)), 2) AS revenue,
       count(*) FILTER (status = 'CANCELLED') / count(*) AS cancellation_rate
FROM (SELECT *, date_trunc('month', order_date)::DATE AS order_month FROM order_summary)
JOIN silver_customers USING (customer_id)
GROUP BY ROLLUP (city, order_month)
HAVING count(*) > 0
