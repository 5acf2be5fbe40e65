SELECT room_id, room_number, entry_name AS type_name, rate AS base_rate, status
FROM room
JOIN master_list ON entry_id = room_type_id AND kind = 'room_type'
ANTI JOIN live_holds USING (room_id)
