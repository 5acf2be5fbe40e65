SELECT entry_id AS room_type_id,
       CASE WHEN NOT known THEN 'not_found' WHEN booked > 0 THEN 'blocked' ELSE 'deleted' END AS outcome,
       if(outcome = 'blocked', booked, 0) AS blocking_rows,
       if(outcome = 'deleted', rooms, 0) AS rooms_deleted
FROM (
    SELECT DISTINCT entry_id,
           entry_id IN (SELECT entry_id FROM master_list WHERE kind = 'room_type') AS known,
           (SELECT count(*) FROM room WHERE room_type_id = entry_id) AS rooms,
           (SELECT count(*) FROM room JOIN reservation_room USING (room_id)
            WHERE room_type_id = entry_id) AS booked
    FROM desk_request WHERE kind = 'drop_type' AND entry_id IS NOT NULL)
