SELECT customer_id, row_number() OVER statement AS line_no, line_type, document_id, posted_at, amount,
       CAST(sum(amount) OVER statement AS DECIMAL(20,2)) AS balance
FROM (
    SELECT customer_id, 'invoice', invoice_id, issue_date, total_amount FROM invoice
    UNION
    SELECT customer_id, 'payment', payment_id, payment_date, -amount
    FROM payment JOIN invoice USING (invoice_id)
) lines (customer_id, line_type, document_id, posted_at, amount)
WINDOW statement AS (PARTITION BY customer_id ORDER BY posted_at, line_type, document_id)
