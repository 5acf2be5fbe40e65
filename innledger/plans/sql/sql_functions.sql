SELECT reservation_id, room_id, TRY_CAST(total_charge AS DECIMAL(10,2)) AS total,
       room_id IN (SELECT room_id FROM sellable_rooms) AND NOT EXISTS (
           FROM live_holds h
           WHERE h.room_id = a.room_id AND h.reservation_id <> a.reservation_id
             AND h.check_in_date < s.check_out_date AND s.check_in_date < h.check_out_date
       ) AS available
FROM reservation_room a JOIN stay_charges s USING (reservation_id)
