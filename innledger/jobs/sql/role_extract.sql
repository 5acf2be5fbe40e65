SELECT role_name, data_set, row_count
FROM (
    SELECT view_name AS data_set, row_count FROM publish_views
    UNION ALL
    SELECT table_name, distinct_rows FROM table_row_counts
    WHERE table_name NOT IN ('master_list', 'desk_request')
    UNION ALL
    SELECT kind, count(entry_id)
    FROM (VALUES ('room_type'), ('hall'), ('menu_item'), ('staff')) kinds (kind)
    LEFT JOIN master_list USING (kind) GROUP BY ALL)
JOIN (VALUES
    ('Admin', NULL),
    ('Manager', NULL),
    ('Receptionist', ['guest', 'reservation', 'reservation_room', 'hall_event', 'room', 'room_type',
                      'hall', 'staff', 'guest_bill', 'room_availability']),
    ('Restaurant', ['dining_order', 'order_item', 'menu_item', 'reservation', 'guest']),
    ('Accountant', ['invoice', 'payment', 'guest', 'guest_bill', 'event_bill', 'outstanding_invoices'])
) roles (role_name, only_these) ON only_these IS NULL OR list_contains(only_these, data_set)
