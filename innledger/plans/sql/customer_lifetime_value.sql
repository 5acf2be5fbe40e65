SELECT customer_id, full_name, nationality, n AS invoices_raised,
       CAST(cents * 0.01 AS DECIMAL(20,2)) AS lifetime_value,
       CAST((2 * cents + n) // (2 * n) * 0.01 AS DECIMAL(20,2)) AS average_invoice
FROM guest
JOIN (
    SELECT customer_id, count(*) AS n, CAST(sum(total_amount) * 100 AS BIGINT) AS cents
    FROM invoice GROUP BY ALL
) USING (customer_id)
WHERE cents > 200000
