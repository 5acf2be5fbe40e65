SELECT *, findings = 0 AS passed
FROM (
    SELECT 'invoice_totals', count(*) FROM invoice_reconciliation WHERE calculated <> total_amount
    UNION ALL SELECT 'room_status', count(*) FROM room_status_drift
    UNION ALL SELECT 'invoice_status', count(*) FROM invoice_status_drift
    UNION ALL SELECT 'double_bookings', count(*) FROM double_bookings
    UNION ALL SELECT 'password_hashes', count(*) FROM credential_audit WHERE NOT hash_ok
) checks (check_name, findings)
