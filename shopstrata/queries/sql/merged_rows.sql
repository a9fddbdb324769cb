-- needs: earlier_rows, latest_rows
SELECT *
FROM earlier_rows ANTI JOIN (FROM latest_rows WHERE action = 'UPDATE') USING (dataset, merge_key)
UNION ALL BY NAME
SELECT l.* EXCLUDE (action)
FROM latest_rows l JOIN earlier_rows USING (dataset, merge_key)
WHERE action = 'UPDATE'
UNION ALL BY NAME
SELECT * EXCLUDE (action) FROM latest_rows WHERE action = 'INSERT'
