SELECT invoice_id, status, live_status, amount_paid, amount_received FROM invoice_balances
SEMI JOIN guest USING (customer_id)
WHERE lower(status) <> lower(live_status)
