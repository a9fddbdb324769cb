-- needs: delivered_rows, earlier_rows
-- Each feed's latest delivery, with what merging it into the earlier rows does with each row.
SELECT *,
       CASE
           WHEN NOT EXISTS (
               FROM earlier_rows e WHERE e.dataset = l.dataset AND e.merge_key = l.merge_key
           ) THEN 'INSERT'
           WHEN count(*) OVER (PARTITION BY dataset, merge_key) = 1 THEN 'UPDATE'
           ELSE 'CONFLICT'
       END AS action
FROM (FROM delivered_rows QUALIFY batch_date = max(batch_date) OVER (PARTITION BY dataset)) l
