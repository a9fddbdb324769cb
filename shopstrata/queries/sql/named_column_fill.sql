-- needs: csv_lines, csv_headers, feed_columns
WITH named AS (
    SELECT dataset, unnest(expected) AS column_name FROM feed_columns
    UNION SELECT dataset, unnest(header) FROM csv_headers
),
cells AS (
    SELECT dataset, column_name, file_path,
           nullif(fields[list_position(header, column_name)], '') AS field
    FROM named
    LEFT JOIN (FROM csv_lines JOIN csv_headers USING (file_path, dataset) WHERE NOT is_header)
        USING (dataset)
    WHERE column_name <> ''
)
SELECT dataset, column_name, NOT list_contains(expected, column_name) AS is_extra,
       count(file_path) AS row_count, count(field) AS filled_rows,
       count(DISTINCT field) AS distinct_values
FROM cells JOIN feed_columns USING (dataset)
GROUP BY ALL
