SELECT seq, reservation_id, reason IS NULL AS accepted, reason,
       if(accepted, count(*) FILTER (accepted) OVER (ORDER BY seq)
                    + (SELECT ifnull(max(invoice_id), 0) FROM invoice), NULL) AS invoice_id,
       if(accepted, payer, NULL) AS customer_id,
       if(accepted, requested_at, NULL) AS issue_date,
       if(accepted, total, NULL) AS total_amount
FROM (
    SELECT seq, reservation_id, requested_at, g.customer_id AS payer,
           TRY_CAST(total_charge AS DECIMAL(10,2)) AS total,
           CASE
               WHEN status IS NULL THEN 'reservation_not_found'
               WHEN lower(status) <> 'checked_in' THEN 'not_checked_in'
               WHEN payer IS NULL OR total IS NULL THEN 'constraint_violation'
               WHEN seq > min(seq) OVER (PARTITION BY reservation_id) THEN 'not_checked_in'
           END AS reason
    FROM desk_calls
    LEFT JOIN stay_charges s USING (reservation_id)
    LEFT JOIN guest g ON g.customer_id = s.customer_id
    WHERE kind = 'check_out'
)
