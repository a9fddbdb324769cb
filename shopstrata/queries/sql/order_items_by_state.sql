-- needs: cleaned_rows
SELECT state, clean_order_id AS order_id, clean_product AS product,
       try_cast(clean_quantity AS INTEGER) AS quantity, clean_price AS price
FROM cleaned_rows
WHERE dataset = 'order_items' AND failed_column IS NULL
