SELECT a.* REPLACE (
    tonight.reservation_id AS current_reservation_id,
    full_name AS current_guest,
    check_out_date AS occupied_until)
FROM room_availability a
LEFT JOIN (
    SELECT * FROM reservation_room JOIN reservation USING (reservation_id)
    LEFT JOIN guest USING (customer_id)
    WHERE lower(status) IN ('confirmed', 'checked_in')
      AND DATE '2026-08-07' BETWEEN check_in_date AND check_out_date - 1
) tonight USING (room_id)
