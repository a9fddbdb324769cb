-- needs: latest_rows
SELECT * EXCLUDE (merge_key, batch_date, action) FROM latest_rows WHERE action = 'CONFLICT'
