SELECT invoice_id, customer_id, full_name, email, phone, issue_date, total_amount, amount_received,
       balance_due, payments_made, last_payment_date, days_since_issue, live_status
FROM invoice_balances JOIN guest USING (customer_id)
