-- Every delivered row as JSON, with its table and key.
SELECT 'master_list' AS table_name, entry_id AS row_id, CAST(NULL AS BIGINT) AS second_id,
       to_json(t) AS content
FROM master_list t
UNION ALL SELECT 'guest', customer_id, NULL, to_json(t) FROM guest t
UNION ALL SELECT 'room', room_id, NULL, to_json(t) FROM room t
UNION ALL SELECT 'reservation', reservation_id, NULL, to_json(t) FROM reservation t
UNION ALL SELECT 'reservation_room', reservation_id, room_id, to_json(t) FROM reservation_room t
UNION ALL SELECT 'hall_event', event_id, NULL, to_json(t) FROM hall_event t
UNION ALL SELECT 'dining_order', order_id, NULL, to_json(t) FROM dining_order t
UNION ALL SELECT 'order_item', order_id, item_id, to_json(t) FROM order_item t
UNION ALL SELECT 'invoice', invoice_id, NULL, to_json(t) FROM invoice t
UNION ALL SELECT 'payment', payment_id, NULL, to_json(t) FROM payment t
UNION ALL SELECT 'guest_feedback', feedback_id, NULL, to_json(t) FROM guest_feedback t
UNION ALL SELECT 'desk_request', seq, NULL, to_json(t) FROM desk_request t
