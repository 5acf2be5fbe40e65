SELECT 'reservation' AS table_name, reservation_id AS row_id, customer_id, check_out_date AS ended_on
FROM reservation ANTI JOIN invoice USING (reservation_id)
WHERE lower(status) = 'completed'
UNION ALL
SELECT 'hall_event', event_id, customer_id, CAST(end_time AS DATE)
FROM hall_event ANTI JOIN invoice USING (event_id)
WHERE lower(status) = 'completed'
