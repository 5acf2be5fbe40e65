SELECT customer_id, full_name,
       CAST(cents * 0.01 AS DECIMAL(20,2)) AS total_spent,
       CAST((2 * all_cents + sign(all_cents) * n) // (2 * n) * 0.01 AS DECIMAL(20,2))
           AS average_invoice,
       CAST((2 * (cents * n - all_cents) + n) // (2 * n) * 0.01 AS DECIMAL(20,2)) AS above_average_by
FROM guest
JOIN (
    SELECT customer_id, CAST(sum(total_amount) * 100 AS BIGINT) AS cents,
           CAST(sum(cents) OVER () AS BIGINT) AS all_cents, CAST(sum(count(*)) OVER () AS BIGINT) AS n
    FROM invoice GROUP BY customer_id
) USING (customer_id)
WHERE cents * n > all_cents
