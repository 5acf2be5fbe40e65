SELECT room_id, room_number, recorded_status, live_status, current_reservation_id, current_guest
FROM room_availability_per_assignment WHERE lower(recorded_status) <> lower(live_status)
