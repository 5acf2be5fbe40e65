SELECT table_name, column_name, row_id, CAST(length(value) AS DECIMAL(20,2)) AS found
FROM exported_values
WHERE length(value) > CASE
    WHEN column_name IN ('full_name', 'email', 'event_name') THEN 150
    WHEN column_name = 'entry_name' AND kind IN ('hall', 'menu_item') THEN 100
    WHEN column_name IN ('entry_name', 'category', 'id_number', 'nationality', 'event_type', 'method')
        THEN 50
    WHEN column_name = 'phone' THEN 20
    WHEN column_name IN ('room_number', 'floor_no') THEN 10
END
UNION ALL
SELECT 'reservation', 'total', reservation_id, total_charge
FROM stay_charges WHERE abs(total_charge) >= 100000000
