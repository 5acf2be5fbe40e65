SELECT seq, reservation_id,
       coalesce(refusal, if(taken > 0, 'room_unavailable', 'possible')) AS outcome,
       if(refusal IS NULL, assigned, NULL) AS rooms,
       if(refusal IS NULL, taken, NULL) AS rooms_unavailable
FROM (
    SELECT seq, c.reservation_id,
           CASE
               WHEN stay.reservation_id IS NULL THEN 'reservation_not_found'
               WHEN (check_out > check_in) IS NOT TRUE THEN 'invalid_dates'
           END AS refusal,
           count(a.room_id) AS assigned,
           count(a.room_id) FILTER (
               a.room_id NOT IN (SELECT room_id FROM sellable_rooms) OR EXISTS (
                   FROM live_holds h
                   WHERE h.room_id = a.room_id AND h.reservation_id <> a.reservation_id
                     AND h.check_in_date < check_out AND h.check_out_date > check_in)
           ) AS taken
    FROM desk_calls c
    LEFT JOIN reservation stay ON stay.reservation_id = c.reservation_id
    LEFT JOIN reservation_room a ON a.reservation_id = c.reservation_id
    WHERE kind = 'redate'
    GROUP BY 1, 2, 3
)
