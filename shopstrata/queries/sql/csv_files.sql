SELECT *, split_part(file_path, '/', 1) AS dataset
FROM landing_files
WHERE file_path SIMILAR TO '(customers|orders|order_items)/[^/]*\.[cC][sS][vV]'
