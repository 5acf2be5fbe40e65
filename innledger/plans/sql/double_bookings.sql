SELECT booking_a, booking_b, room_id, a_in, a_out, b_in, b_out
FROM live_holds a (booking_a, room_id, a_rate, a_in, a_out)
JOIN live_holds b (booking_b, room_id, b_rate, b_in, b_out) USING (room_id)
WHERE booking_a < booking_b AND a_in < b_out AND b_in < a_out
