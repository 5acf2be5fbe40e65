WITH RECURSIVE
    asked AS (
        SELECT seq, c.reservation_id, room_id,
               {id: c.reservation_id, arrives: check_in_date, leaves: check_out_date,
                live: lower(status) <> 'cancelled'} AS stay,
               row_number() OVER (PARTITION BY room_id ORDER BY seq) AS turn,
               NOT EXISTS (FROM sellable_rooms WHERE room_id = c.room_id) OR EXISTS (
                   FROM live_holds h
                   WHERE h.room_id = c.room_id AND h.reservation_id <> c.reservation_id
                     AND h.check_in_date < r.check_out_date AND h.check_out_date > r.check_in_date
               ) AS unavailable,
               r.reservation_id IS NULL OR amount IS NULL OR EXISTS (
                   FROM reservation_room WHERE reservation_id = c.reservation_id AND room_id = c.room_id
               ) AS invalid
        FROM desk_calls c LEFT JOIN reservation r ON r.reservation_id = c.reservation_id
        WHERE kind = 'assign'),
    walk (room_id, turn, seq, reason, added) AS (
        SELECT room_id, 0::BIGINT, NULL::BIGINT, NULL::VARCHAR, [stay][2:] FROM asked WHERE turn = 1
        UNION ALL
        SELECT room_id, turn, seq, why, if(why IS NULL, added || [stay], added)
        FROM (
            SELECT a.*, added,
                   CASE
                       WHEN unavailable OR len([t FOR t IN added IF t.live AND t.id <> stay.id
                           AND t.arrives < stay.leaves AND t.leaves > stay.arrives]) > 0
                           THEN 'room_unavailable'
                       WHEN invalid OR len([t FOR t IN added IF t.id = stay.id]) > 0
                           THEN 'constraint_violation'
                   END AS why
            FROM walk w JOIN asked a ON a.room_id IS NOT DISTINCT FROM w.room_id AND a.turn = w.turn + 1))
SELECT seq, reservation_id, asked.room_id, reason IS NULL AS accepted, reason
FROM walk JOIN asked USING (seq)
