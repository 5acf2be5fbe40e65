WITH RECURSIVE
    asked AS (
        SELECT seq, c.room_id, check_in, check_out, rate,
               row_number() OVER (PARTITION BY c.room_id ORDER BY seq) AS turn,
               CASE
                   WHEN r.room_id IS NULL OR EXISTS (
                       FROM live_holds h
                       WHERE h.room_id = c.room_id
                         AND check_in_date < check_out AND check_out_date > check_in)
                       THEN 'room_unavailable'
                   WHEN num_guests > capacity THEN 'over_capacity'
                   WHEN (check_out > check_in AND num_guests <= capacity
                         AND customer_id IN (SELECT customer_id FROM guest)
                         AND staff_id IN (SELECT entry_id FROM master_list WHERE kind = 'staff')
                        ) IS NOT TRUE THEN 'constraint_violation'
               END AS fault
        FROM desk_calls c
        LEFT JOIN sellable_rooms r ON r.room_id = c.room_id
        LEFT JOIN master_list m ON m.entry_id = room_type_id AND m.kind = 'room_type'
        WHERE c.kind = 'book'),
    walk (room_id, turn, seq, reason, taken) AS (
        SELECT DISTINCT room_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, []::DATE[][] FROM asked
        UNION ALL
        SELECT room_id, turn, seq, why, if(why IS NULL, taken || [[check_in, check_out]], taken)
        FROM (
            SELECT a.*, taken,
                   if(len([t FOR t IN taken IF t[1] < check_out AND t[2] > check_in]) > 0,
                      'room_unavailable', fault) AS why
            FROM walk w JOIN asked a ON a.room_id IS NOT DISTINCT FROM w.room_id AND a.turn = w.turn + 1))
SELECT seq, reason IS NULL AS accepted, reason,
       if(accepted, count(*) FILTER (accepted) OVER (ORDER BY seq)
                    + (SELECT ifnull(max(reservation_id), 0) FROM reservation), NULL) AS reservation_id,
       if(accepted, rate, NULL) AS rate_applied
FROM walk JOIN asked USING (seq)
