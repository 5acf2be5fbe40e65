-- Every room with the lowest stay that is in it on 2026-08-07, and the status that this implies.
SELECT
    room.*,
    current_reservation_id,
    CASE
        WHEN lower(room.status) = 'maintenance' THEN 'Maintenance'
        WHEN current_reservation_id IS NULL THEN 'Available'
        ELSE 'Occupied'
    END AS live_status
FROM room
LEFT JOIN (
    SELECT room_id, min(reservation_id) AS current_reservation_id
    FROM reservation_room JOIN reservation USING (reservation_id)
    WHERE lower(status) IN ('confirmed', 'checked_in')
      AND DATE '2026-08-07' BETWEEN check_in_date AND check_out_date - 1
    GROUP BY ALL
) USING (room_id)
