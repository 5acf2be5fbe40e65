SELECT invoice_id, total_amount, if(touched, amount_received, amount_paid) AS amount_paid,
       if(touched, live_status, status) AS status, touched
FROM (
    SELECT *, ifnull(last_payment_date >= TIMESTAMP '2026-07-01', false) AS touched
    FROM invoice_balances)
