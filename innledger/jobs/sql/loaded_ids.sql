-- The first key column of every row that the integrity rules let in.
WITH
    sound AS (
        SELECT table_name, row_id FROM delivered_rows
        EXCEPT SELECT table_name, row_id FROM check_not_null
        EXCEPT SELECT table_name, row_id FROM check_predicate
        EXCEPT SELECT table_name, row_id FROM check_enum
        EXCEPT SELECT table_name, row_id FROM check_type_bounds WHERE column_name <> 'total'),
    entries AS (FROM master_list SEMI JOIN sound ON table_name = 'master_list' AND row_id = entry_id),
    guests AS (
        SELECT min(customer_id) AS customer_id
        FROM guest SEMI JOIN sound ON table_name = 'guest' AND row_id = customer_id
        GROUP BY lower(email)),
    rooms AS (
        SELECT room_id FROM room SEMI JOIN sound ON table_name = 'room' AND row_id = room_id
        SEMI JOIN entries ON kind = 'room_type' AND entry_id = room_type_id),
    stays AS (
        SELECT reservation_id
        FROM reservation SEMI JOIN sound ON table_name = 'reservation' AND row_id = reservation_id
        SEMI JOIN entries ON kind = 'staff' AND entry_id = staff_id
        WHERE customer_id IN (FROM guests)),
    hosted AS (
        SELECT event_id
        FROM hall_event SEMI JOIN sound ON table_name = 'hall_event' AND row_id = event_id
        SEMI JOIN entries ON kind = 'hall' AND entry_id = hall_id
        WHERE customer_id IN (FROM guests)),
    meals AS (
        SELECT order_id
        FROM dining_order SEMI JOIN sound ON table_name = 'dining_order' AND row_id = order_id
        SEMI JOIN entries ON kind = 'staff' AND entry_id = staff_id
        WHERE reservation_id IN (FROM stays)),
    invoices AS (
        SELECT invoice_id FROM invoice SEMI JOIN sound ON table_name = 'invoice' AND row_id = invoice_id
        WHERE customer_id IN (FROM guests)
          AND (reservation_id IS NULL OR reservation_id IN (FROM stays))
          AND (event_id IS NULL OR event_id IN (FROM hosted)))
SELECT 'master_list' AS table_name, entry_id AS row_id FROM entries
UNION ALL SELECT 'guest', * FROM guests
UNION ALL SELECT 'room', * FROM rooms
UNION ALL SELECT 'reservation', * FROM stays
UNION ALL SELECT 'hall_event', * FROM hosted
UNION ALL SELECT 'dining_order', * FROM meals
UNION ALL SELECT 'invoice', * FROM invoices
UNION ALL SELECT 'reservation_room', reservation_id FROM reservation_room
          WHERE reservation_id IN (FROM stays) AND room_id IN (FROM rooms)
UNION ALL SELECT 'order_item', order_id FROM order_item
          SEMI JOIN entries ON kind = 'menu_item' AND entry_id = item_id
          WHERE order_id IN (FROM meals)
UNION ALL SELECT DISTINCT 'payment', payment_id FROM payment
          SEMI JOIN sound ON table_name = 'payment' AND row_id = payment_id
          WHERE invoice_id IN (FROM invoices)
UNION ALL SELECT DISTINCT 'guest_feedback', feedback_id FROM guest_feedback
          SEMI JOIN sound ON table_name = 'guest_feedback' AND row_id = feedback_id
          WHERE customer_id IN (FROM guests)
            AND (reservation_id IS NULL OR reservation_id IN (FROM stays))
