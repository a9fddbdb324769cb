FROM (VALUES
    ('customers', ['customer_id', 'name', 'city']),
    ('orders', ['order_id', 'customer_id', 'order_date', 'status']),
    ('order_items', ['order_id', 'product', 'quantity', 'price'])
) feeds (dataset, expected)
