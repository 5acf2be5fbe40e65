SELECT table_name, count(content) AS row_count, count(DISTINCT content) AS distinct_rows
FROM (
    SELECT unnest(['master_list', 'guest', 'room', 'reservation', 'reservation_room', 'hall_event',
                   'dining_order', 'order_item', 'invoice', 'payment', 'guest_feedback',
                   'desk_request']) AS table_name)
LEFT JOIN delivered_rows USING (table_name)
GROUP BY ALL
