SELECT table_name, row_id, second_id, count(*) AS copies, count(DISTINCT content) AS versions
FROM delivered_rows
GROUP BY ALL
HAVING copies > 1 OR row_id IS NULL
    OR (second_id IS NULL AND table_name IN ('reservation_room', 'order_item'))
