SELECT reservation_id, full_name, dining_charge FROM guest_bill WHERE dining_charge = 0
