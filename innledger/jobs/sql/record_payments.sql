WITH RECURSIVE
    asked AS (
        SELECT seq, invoice_id, amount, method, balance_due,
               row_number() OVER (PARTITION BY invoice_id ORDER BY seq) AS turn
        FROM desk_calls LEFT JOIN invoice_balances USING (invoice_id)
        WHERE kind = 'pay'),
    walk (invoice_id, turn, seq, amount, reason, owing) AS (
        SELECT invoice_id, 0::BIGINT, NULL::BIGINT, amount, NULL::VARCHAR, balance_due
        FROM asked WHERE turn = 1
        UNION ALL
        SELECT a.invoice_id, a.turn, a.seq, a.amount,
               CASE
                   WHEN owing IS NULL THEN 'invoice_not_found'
                   WHEN a.amount <= 0 THEN 'non_positive_amount'
                   WHEN a.amount > owing THEN 'exceeds_balance'
                   WHEN a.amount IS NULL OR method IS NULL OR length(method) > 50
                       THEN 'constraint_violation'
               END AS why,
               if(why IS NULL, owing - a.amount, owing)
        FROM walk w
        JOIN asked a ON a.invoice_id IS NOT DISTINCT FROM w.invoice_id AND a.turn = w.turn + 1)
SELECT seq, invoice_id, amount, reason IS NULL AS accepted, reason,
       if(accepted, count(*) FILTER (accepted) OVER (ORDER BY seq)
                    + (SELECT ifnull(max(payment_id), 0) FROM payment), NULL) AS payment_id
FROM walk
WHERE turn > 0
