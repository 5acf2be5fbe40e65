SELECT seq, room_id,
       count(*) FILTER (free) AS free_rooms,
       first(candidate ORDER BY candidate <> room_id, candidate) FILTER (free) AS offered_room_id
FROM (
    SELECT seq, c.room_id, other.room_id AS candidate,
           lower(other.status) <> 'maintenance' AND NOT EXISTS (
               FROM live_holds h
               WHERE h.room_id = other.room_id AND h.reservation_id IS DISTINCT FROM c.reservation_id
                 AND check_in_date < check_out AND check_out_date > check_in
           ) AS free
    FROM desk_calls c
    JOIN room asked ON asked.room_id = c.room_id
    JOIN room other ON other.room_type_id = asked.room_type_id
    WHERE kind = 'probe' AND check_out > check_in
)
GROUP BY ALL
