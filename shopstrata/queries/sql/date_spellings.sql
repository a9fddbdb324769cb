WITH spellings AS (
    SELECT trim(order_date, ' ') AS date_text, count(*) AS row_count
    FROM raw_orders
    WHERE order_date IS NOT NULL
    GROUP BY ALL
),
parsed AS (
    SELECT *,
           CASE
               WHEN date_text SIMILAR TO '\d{4}-\d{2}-\d{2}' THEN 'yyyy-MM-dd'
               WHEN date_text SIMILAR TO '\d{2}/\d{2}/\d{4}' THEN 'MM/dd/yyyy'
               WHEN date_text SIMILAR TO '\d{2}-\d{2}-\d{4}' THEN 'dd-MM-yyyy'
               WHEN date_text SIMILAR TO '\d{1,2}/\d{1,2}/\d{2}' THEN 'M/d/yy'
           END AS shape,
           CASE shape
               WHEN 'yyyy-MM-dd' THEN try_strptime(date_text, '%Y-%m-%d')
               WHEN 'MM/dd/yyyy' THEN try_strptime(date_text, '%m/%d/%Y')
               WHEN 'dd-MM-yyyy' THEN try_strptime(date_text, '%d-%m-%Y')
               WHEN 'M/d/yy' THEN try_strptime(date_text[:-3] || '20' || date_text[-2:], '%m/%d/%Y')
           END::DATE AS named_day
    FROM spellings
)
SELECT date_text,
       if(year(named_day) > 0, named_day, NULL) AS parsed_date,
       if(year(named_day) > 0, shape, NULL) AS matched_format,
       row_count
FROM parsed
