SELECT seq, reservation_id, TRY_CAST(total_charge AS DECIMAL(10,2)) AS total
FROM desk_calls LEFT JOIN stay_charges USING (reservation_id)
WHERE kind = 'quote'
