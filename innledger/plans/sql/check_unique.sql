SELECT customer_id, email, count(*) OVER sharing AS holders,
       min(customer_id) OVER sharing AS first_customer_id
FROM guest
WHERE email IS NOT NULL
WINDOW sharing AS (PARTITION BY lower(email))
QUALIFY holders > 1
