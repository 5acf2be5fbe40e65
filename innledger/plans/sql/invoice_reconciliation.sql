SELECT invoice_id, total_amount,
       CAST(ifnull(total_charge, 0) + ifnull(hall_charge, 0) AS DECIMAL(20,2)) AS calculated
FROM invoice LEFT JOIN guest_bill USING (reservation_id) LEFT JOIN event_bill USING (event_id)
