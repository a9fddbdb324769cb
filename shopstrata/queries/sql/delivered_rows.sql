-- The three feeds side by side. merge_key is null if any part of the business key is.
SELECT 'customers' AS dataset, if(customer_id IS NULL, NULL, [customer_id]) AS merge_key, *
FROM raw_customers
UNION ALL BY NAME
SELECT 'orders' AS dataset, if(order_id IS NULL, NULL, [order_id]) AS merge_key, *
FROM raw_orders
UNION ALL BY NAME
SELECT 'order_items' AS dataset,
       if(order_id IS NULL OR product IS NULL, NULL, [order_id, product]) AS merge_key, *
FROM raw_order_items
