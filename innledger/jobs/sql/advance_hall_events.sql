WITH facts AS (
    SELECT event_id, status AS old_status, end_time,
        (SELECT coalesce(sum(amount_received), 0) FROM invoice_balances i
         WHERE i.event_id = e.event_id)::DECIMAL(20,2) AS received,
        (SELECT count(*) FROM assign_event_staff a WHERE a.event_id = e.event_id) AS crew
    FROM hall_event e
), deposited AS (
    SELECT *, if(lower(old_status) = 'pending_deposit' AND received > 0, 'Confirmed', old_status) AS so_far
    FROM facts
)
SELECT event_id, old_status,
       if(lower(so_far) = 'confirmed' AND end_time <= TIMESTAMP '2026-08-07', 'Completed', so_far) AS status,
       received, if(lower(old_status) = 'cancelled', crew, 0) AS crew_removed,
       crew - crew_removed AS crew_left
FROM deposited
