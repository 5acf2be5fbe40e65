SELECT room_id, room_number, recorded_status, live_status FROM room_availability
WHERE lower(recorded_status) <> lower(live_status)
