SELECT room_id, room_number, floor_no, entry_name AS type_name, rate AS base_rate,
       capacity AS max_occupancy, r.status AS recorded_status, current_reservation_id,
       full_name AS current_guest, check_out_date AS occupied_until, live_status
FROM live_rooms r
JOIN master_list ON entry_id = room_type_id AND kind = 'room_type'
LEFT JOIN reservation ON reservation_id = current_reservation_id
LEFT JOIN guest USING (customer_id)
