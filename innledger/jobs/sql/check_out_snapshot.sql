WITH closed AS (SELECT reservation_id FROM check_out WHERE accepted)
SELECT 'invoice' AS table_name, invoice_id AS row_id, NULL AS old_status, 'Unpaid' AS new_status
FROM check_out WHERE accepted
UNION ALL
SELECT 'reservation', reservation_id, status, 'Completed'
FROM reservation WHERE reservation_id IN (FROM closed)
UNION ALL
SELECT 'dining_order', order_id, order_status, 'Billed'
FROM dining_order WHERE reservation_id IN (FROM closed) AND lower(order_status) = 'open'
UNION ALL
SELECT DISTINCT 'room', room_id, status, 'Available'
FROM room JOIN reservation_room USING (room_id)
WHERE reservation_id IN (FROM closed) AND lower(ifnull(status, '')) NOT IN ('maintenance', 'available')
