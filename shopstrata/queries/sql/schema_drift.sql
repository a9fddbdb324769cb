-- needs: field_values, number_spellings
WITH fits AS (
    SELECT dataset, batch_date, column_name, field, [
        if(text SIMILAR TO '[+-]?\d+', 'integer', ''),
        if(number IS NOT NULL, 'double', ''),
        if(text SIMILAR TO '\d{4}-\d\d-\d\d' AND year(try_strptime(text, '%Y-%m-%d')) > 0,
           'date', ''),
        'string'
    ] AS kinds
    FROM (SELECT *, trim(field, ' ') AS text FROM field_values)
    LEFT JOIN number_spellings ON spelling = text
),
inferred AS (
    SELECT dataset, batch_date, column_name,
           CASE
               WHEN count(field) = 0 THEN 'string'
               WHEN bool_and(field IS NULL OR list_contains(kinds, 'integer')) THEN 'integer'
               WHEN bool_and(field IS NULL OR list_contains(kinds, 'double')) THEN 'double'
               WHEN bool_and(field IS NULL OR list_contains(kinds, 'date')) THEN 'date'
               ELSE 'string'
           END AS inferred_type
    FROM fits
    GROUP BY ALL
)
SELECT dataset, batch_date, column_name, inferred_type, first_type,
       count(field) FILTER (NOT list_contains(kinds, first_type)) AS misfit_values
FROM fits
JOIN inferred USING (dataset, batch_date, column_name)
JOIN (
    SELECT dataset, column_name, min_by(inferred_type, batch_date) AS first_type
    FROM inferred
    GROUP BY ALL
) USING (dataset, column_name)
GROUP BY ALL
