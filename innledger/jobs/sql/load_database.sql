SELECT table_name, row_count AS rows_read, row_count - distinct_rows AS rows_repeated,
       distinct_rows - count(row_id) AS rows_refused, count(row_id) AS rows_loaded
FROM table_row_counts LEFT JOIN loaded_ids USING (table_name)
WHERE table_name <> 'desk_request'
GROUP BY table_name, row_count, distinct_rows
