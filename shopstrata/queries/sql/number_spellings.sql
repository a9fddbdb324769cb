-- needs: delivered_rows
-- Every trimmed field that is a number, with its value.
SELECT DISTINCT trim(field, ' ') AS spelling, try_cast(spelling AS DOUBLE) AS number
FROM (
    SELECT unnest([*COLUMNS(* EXCLUDE (dataset, merge_key, batch_date))]) AS field
    FROM delivered_rows
)
WHERE spelling SIMILAR TO '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?' AND isfinite(number)
