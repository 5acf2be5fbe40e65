-- Every invoice with what the ledger has received for it.
SELECT
    i.*,
    CAST(coalesce(received, 0) AS DECIMAL(20,2)) AS amount_received,
    CAST(total_amount - amount_received AS DECIMAL(20,2)) AS balance_due,
    payments_made,
    last_payment_date,
    CAST(DATE '2026-08-07' - CAST(issue_date AS DATE) AS INTEGER) AS days_since_issue,
    CASE WHEN balance_due <= 0 THEN 'Paid' WHEN amount_received > 0 THEN 'Partial' ELSE 'Unpaid' END
        AS live_status
FROM invoice i
LEFT JOIN (
    SELECT invoice_id, sum(amount), count(*), max(payment_date)
    FROM (SELECT DISTINCT * FROM payment)
    GROUP BY ALL
) ledger (invoice_id, received, payments_made, last_payment_date) USING (invoice_id)
