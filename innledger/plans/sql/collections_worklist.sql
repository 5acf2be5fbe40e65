SELECT invoice_id, full_name, balance_due, days_since_issue FROM outstanding_invoices
WHERE balance_due > 0
