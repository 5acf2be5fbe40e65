WITH judged AS (
    SELECT event_id, customer_id, rate::DECIMAL(20,2) * date_sub('hour', start_time, end_time) AS charge,
        CASE
            WHEN customer_id NOT IN (SELECT customer_id FROM guest) THEN 'unknown_guest'
            WHEN entry_id IS NULL THEN 'unknown_hall'
            WHEN end_time <= start_time THEN 'invalid_times'
            WHEN abs(charge) >= 100000000 THEN 'too_large'
        END AS reason
    FROM hall_event ANTI JOIN invoice USING (event_id)
    LEFT JOIN master_list ON kind = 'hall' AND entry_id = hall_id
    WHERE lower(status) = 'completed'
)
SELECT event_id, customer_id, reason IS NULL AS accepted, reason,
       if(reason IS NULL, (SELECT coalesce(max(invoice_id), 0) FROM invoice)
           + row_number() OVER (PARTITION BY reason ORDER BY event_id), NULL) AS invoice_id,
       if(reason IS NULL, TIMESTAMP '2026-08-07', NULL) AS issue_date,
       if(reason IS NULL, charge, NULL)::DECIMAL(10,2) AS total_amount
FROM judged
