-- CSV keeps every value, but can't tell empty text from null.
SELECT nullif(COLUMNS(* EXCLUDE (batch_date)), '') FROM raw_order_items
