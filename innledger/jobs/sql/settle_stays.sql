SELECT seq, o.reservation_id, o.invoice_id, total_amount,
       CASE
           WHEN amount IS NULL THEN 'not_offered'
           WHEN amount <= 0 THEN 'non_positive_amount'
           WHEN amount > total_amount THEN 'exceeds_balance'
           WHEN method IS NULL OR length(method) > 50 THEN 'constraint_violation'
           ELSE 'accepted'
       END AS payment_outcome,
       if(payment_outcome = 'accepted',
          row_number() OVER (PARTITION BY payment_outcome ORDER BY seq)
          + (SELECT ifnull(max(payment_id), 0) FROM payment), NULL) AS payment_id,
       CAST(if(payment_outcome = 'accepted', amount, 0) AS DECIMAL(10,2)) AS amount_paid,
       CASE WHEN amount_paid = 0 THEN 'Unpaid' WHEN amount_paid = total_amount THEN 'Paid'
            ELSE 'Partial' END AS status
FROM check_out o JOIN desk_calls USING (seq)
WHERE accepted
