SELECT reservation_id, customer_id, full_name, check_in_date, check_out_date, num_nights, status,
       room_charge, dining_charge, total_charge
FROM stay_charges JOIN guest USING (customer_id)
WHERE reservation_id IN (SELECT reservation_id FROM reservation_room)
