SELECT table_name, column_name, row_id, value AS found
FROM exported_values
JOIN (VALUES
    ('room', 'status', ['available', 'occupied', 'maintenance']),
    ('reservation', 'status', ['confirmed', 'checked_in', 'completed', 'cancelled']),
    ('hall_event', 'status', ['pending_deposit', 'confirmed', 'completed', 'cancelled']),
    ('dining_order', 'order_status', ['open', 'billed', 'paid']),
    ('invoice', 'status', ['unpaid', 'partial', 'paid'])
) lists (table_name, column_name, allowed) USING (table_name, column_name)
WHERE NOT list_contains(allowed, lower(value))
