-- needs: delivered_rows
SELECT dataset, if(dataset = 'customers', customer_id, order_id) AS key_id, product,
       count(*) AS row_count,
       count(DISTINCT [customer_id, name, city, order_date, status, quantity, price]) AS versions
FROM delivered_rows
GROUP BY ALL
HAVING count(*) > 1
