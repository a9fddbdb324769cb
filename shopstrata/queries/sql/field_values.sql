-- needs: delivered_rows, feed_columns
SELECT dataset, batch_date, column_name, field
FROM delivered_rows UNPIVOT INCLUDE NULLS (
    field FOR column_name IN (
        customer_id, name, city, order_id, order_date, status, product, quantity, price
    )
)
JOIN feed_columns USING (dataset)
WHERE list_contains(expected, column_name)
