SELECT table_name, column_name, row_id
FROM exported_values
WHERE value IS NULL
  AND column_name NOT IN ('status', 'order_status', 'nationality', 'event_type', 'comments')
  AND NOT (table_name IN ('invoice', 'guest_feedback') AND column_name IN ('reservation_id', 'event_id'))
  AND (column_name <> 'category' OR kind IN ('menu_item', 'staff'))
