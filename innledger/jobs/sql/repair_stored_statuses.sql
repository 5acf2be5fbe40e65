SELECT 'room' AS table_name, room_id AS row_id, status AS old_status, live_status AS new_status,
       NULL AS old_amount, NULL AS new_amount
FROM live_rooms WHERE lower(status) IS DISTINCT FROM lower(live_status)
UNION ALL
SELECT 'invoice', invoice_id, status, live_status, amount_paid, amount_received
FROM invoice_balances
WHERE lower(status) IS DISTINCT FROM lower(live_status) OR amount_paid <> amount_received
