WITH
    change AS (
        SELECT seq, reservation_id, lower(new_status) AS becomes,
               lower(lag(new_status, 1, status) OVER (PARTITION BY reservation_id ORDER BY seq)) AS was
        FROM desk_calls JOIN reservation USING (reservation_id)
        WHERE kind = 'status' AND ifnull(
            lower(new_status) IN ('confirmed', 'checked_in', 'completed', 'cancelled'), true)),
    setting AS (
        SELECT room_id, max(seq) AS last_seq,
               arg_max(if(becomes = 'checked_in', 'Occupied', 'Available'), seq) AS set_to
        FROM change JOIN reservation_room USING (reservation_id) JOIN sellable_rooms USING (room_id)
        WHERE was <> becomes AND becomes <> 'confirmed'
        GROUP BY ALL)
SELECT room_id, room.status AS old_status, ifnull(set_to, room.status) AS status, last_seq
FROM room LEFT JOIN setting USING (room_id)
