-- Room assignments of stays that have a status other than Cancelled.
SELECT reservation_id, room_id, rate_applied, check_in_date, check_out_date
FROM reservation_room JOIN reservation USING (reservation_id)
WHERE lower(status) <> 'cancelled'
