SELECT table_name, column_name, CAST(value AS BIGINT) AS missing_id, count(*) AS orphan_rows
FROM exported_values
ANTI JOIN (
    SELECT 'customer_id', customer_id FROM guest
    UNION ALL SELECT 'reservation_id', reservation_id FROM reservation
    UNION ALL SELECT 'room_id', room_id FROM room
    UNION ALL SELECT 'event_id', event_id FROM hall_event
    UNION ALL SELECT 'order_id', order_id FROM dining_order
    UNION ALL SELECT 'invoice_id', invoice_id FROM invoice
    UNION ALL SELECT replace(kind, 'menu_', '') || '_id', entry_id FROM master_list
              WHERE kind IN ('room_type', 'hall', 'menu_item', 'staff')
) parent (named_in, id) ON named_in = column_name AND CAST(id AS VARCHAR) = value
WHERE value IS NOT NULL
  AND ends_with(column_name, '_id') AND column_name NOT IN ('entry_id', 'payment_id', 'feedback_id')
GROUP BY ALL
