WITH RECURSIVE
    asked AS (
        SELECT seq, customer_id, lower(form ->> 'email') AS email,
               row_number() OVER (ORDER BY seq) AS turn,
               [length(v) FOR v IN form ->> ['full_name', 'email', 'phone', 'id_number', 'nationality']]
                   AS n,
               CASE
                   WHEN form IS NULL THEN 'malformed'
                   WHEN customer_id IS NULL OR n[1] + n[2] + n[3] + n[4] IS NULL THEN 'missing_value'
                   WHEN n[1] > 150 OR n[2] > 150 OR n[3] > 20 OR n[4] > 50 OR n[5] > 50 THEN 'too_long'
               END AS fault
        FROM desk_forms WHERE kind = 'add_guest'),
    walk (turn, reason, ids, emails) AS (
        SELECT 0::BIGINT, NULL::VARCHAR,
               (SELECT list(customer_id) FROM guest SEMI JOIN asked USING (customer_id)),
               (SELECT list(email) FROM asked WHERE email IN (SELECT lower(email) FROM guest))
        UNION ALL
        SELECT a.turn,
               CASE
                   WHEN fault IS NOT NULL THEN fault
                   WHEN list_contains(ids, customer_id) THEN 'duplicate_id'
                   WHEN list_contains(emails, email) THEN 'duplicate_email'
               END AS why,
               if(why IS NULL, list_append(ids, customer_id), ids),
               if(why IS NULL, list_append(emails, email), emails)
        FROM walk w JOIN asked a ON a.turn = w.turn + 1)
SELECT seq, customer_id, reason IS NULL AS accepted, reason FROM walk JOIN asked USING (turn)
