-- needs: csv_files
-- Every line with text of every CSV file, with its fields.
SELECT file_path, dataset, line_no, line,
       line_no = min(line_no) OVER (PARTITION BY file_path) AS is_header,
       [
           if(field SIMILAR TO '".*"', replace(field[2:-2], '\"', '"'), field)
           FOR field IN regexp_extract_all(line || ',', '("(?:\\"|[^"])*"|[^,]*),', 1)
       ] AS fields
FROM (
    SELECT file_path, dataset, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (
        SELECT *, split(replace(regexp_replace(content, '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n')
            AS lines
        FROM csv_files
    )
)
WHERE trim(line, e' \t') <> ''
