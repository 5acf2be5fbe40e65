SELECT seq, room_id,
       EXISTS (FROM sellable_rooms WHERE room_id = c.room_id) AND NOT EXISTS (
           FROM live_holds h
           WHERE h.room_id = c.room_id AND h.reservation_id IS DISTINCT FROM c.reservation_id
             AND check_in_date < check_out AND check_out_date > check_in
       ) AS available
FROM desk_calls c
WHERE kind = 'probe'
