SELECT seq, kind, requested_at, db_account,
       CASE kind WHEN 'check_out' THEN reservation_id WHEN 'pay' THEN invoice_id ELSE room_id END
           AS subject_id,
       reason
FROM desk_calls
JOIN (
    SELECT seq, reason FROM create_reservations
    UNION ALL SELECT seq, reason FROM check_out
    UNION ALL SELECT seq, reason FROM record_payments
    UNION ALL SELECT seq, reason FROM guard_room_assignments
) USING (seq)
WHERE reason IS NOT NULL
