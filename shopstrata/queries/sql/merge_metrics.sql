-- needs: delivered_rows, replayed_rows
WITH offered AS (
    SELECT dataset, merge_key, batch_date, count(*) AS n FROM delivered_rows GROUP BY ALL
),
held AS (SELECT dataset, merge_key, first_batch_date, count(*) AS n FROM replayed_rows GROUP BY ALL)
SELECT *, sum(inserted_rows) OVER (PARTITION BY dataset ORDER BY batch_date)::BIGINT AS table_rows
FROM (
    SELECT o.dataset, o.batch_date,
           sum(o.n)::BIGINT AS source_rows,
           sum(if(h.n IS NULL, o.n, 0))::BIGINT AS inserted_rows,
           sum(if(h.n > 0 AND o.n = 1, h.n, 0))::BIGINT AS updated_rows,
           sum(if(h.n > 0 AND o.n > 1, o.n, 0))::BIGINT AS conflict_rows
    FROM offered o
    LEFT JOIN held h
        ON h.dataset = o.dataset AND h.merge_key = o.merge_key AND h.first_batch_date < o.batch_date
    GROUP BY ALL
)
