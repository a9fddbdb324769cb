-- needs: order_summary, customer_versions
SELECT o.order_id, o.customer_id, order_date, status, order_value, v.version, v.name, v.city,
       latest.city AS current_city, coalesce(order_date < v.valid_from, false) AS before_history
FROM order_summary o
LEFT JOIN customer_versions v
    ON v.customer_id = o.customer_id
    AND (v.valid_from <= order_date OR v.version = 1)
    AND (order_date < v.valid_to OR v.valid_to IS NULL)
LEFT JOIN customer_versions latest
    ON latest.customer_id = o.customer_id AND latest.valid_to IS NULL
