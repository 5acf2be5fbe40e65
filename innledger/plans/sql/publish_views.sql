SELECT view_name, row_count, CAST(ifnull(total, 0) AS DECIMAL(20,2)) AS control_total
FROM (
    SELECT 'guest_bill', count(*), sum(total_charge) FROM guest_bill
    UNION ALL SELECT 'event_bill', count(*), sum(hall_charge) FROM event_bill
    UNION ALL SELECT 'room_availability', count(*), sum(base_rate) FROM room_availability
    UNION ALL SELECT 'room_type_performance', count(*), sum(room_revenue) FROM room_type_performance
    UNION ALL SELECT 'outstanding_invoices', count(*), sum(balance_due) FROM outstanding_invoices
) views (view_name, row_count, total)
