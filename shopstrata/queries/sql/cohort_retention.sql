-- needs: silver_orders
WITH bought AS (
    SELECT customer_id, order_date,
           date_trunc('month', min(order_date) OVER (PARTITION BY customer_id))::DATE
               AS cohort_month
    FROM silver_orders
    WHERE status = 'DELIVERED'
)
SELECT cohort_month,
       date_diff('month', cohort_month, order_date)::INTEGER AS month_offset,
       count(DISTINCT customer_id) AS active_customers,
       cohort_size,
       count(DISTINCT customer_id) / cohort_size AS retention
FROM bought
JOIN (
    SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM bought GROUP BY ALL
) USING (cohort_month)
GROUP BY cohort_month, month_offset, cohort_size
