-- needs: delivered_rows
SELECT * FROM delivered_rows QUALIFY batch_date < max(batch_date) OVER (PARTITION BY dataset)
