-- needs: feed_columns, field_values
SELECT dataset, column_name,
       count(batch_date) AS row_count,
       count(batch_date) - count(field) AS null_values,
       count(*) FILTER (trim(field, ' ') = '') AS blank_values,
       count(*) FILTER (trim(field, ' ') NOT IN ('', field)) AS padded_values,
       count(DISTINCT field) AS distinct_values,
       max(length(field))::INTEGER AS max_length
FROM (SELECT dataset, unnest(expected) AS column_name FROM feed_columns)
LEFT JOIN field_values USING (dataset, column_name)
GROUP BY ALL
