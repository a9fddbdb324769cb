-- needs: delivered_rows
-- Bronze after every delivery was merged in its turn.
WITH inserted AS (
    FROM delivered_rows
    QUALIFY merge_key IS NULL OR batch_date = min(batch_date) OVER (PARTITION BY dataset, merge_key)
),
last_update AS (
    FROM (
        FROM delivered_rows QUALIFY count(*) OVER (PARTITION BY dataset, merge_key, batch_date) = 1
    )
    QUALIFY batch_date = max(batch_date) OVER (PARTITION BY dataset, merge_key)
)
SELECT u.*, i.batch_date AS first_batch_date
FROM last_update u JOIN inserted i USING (dataset, merge_key)
UNION ALL BY NAME
SELECT *, batch_date AS first_batch_date
FROM inserted ANTI JOIN last_update USING (dataset, merge_key)
