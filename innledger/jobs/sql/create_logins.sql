WITH RECURSIVE
    asked AS (
        SELECT seq, form ->> 'username' AS username, role, staff_id, requested_at,
               if(json_exists(form, 'is_active'), form ->> 'is_active', 'true') AS active,
               row_number() OVER (ORDER BY seq) AS turn
        FROM desk_forms
        JOIN (VALUES ('Admin'), ('Manager'), ('Receptionist'), ('Restaurant'), ('Accountant'))
            listed (role) ON lower(role) = lower(form ->> 'role')
        WHERE kind = 'add_login' AND length(username) BETWEEN 4 AND 50
          AND length(form ->> 'password_hash') <= 255 AND active IN ('true', 'false')
          AND (staff_id IS NULL OR staff_id IN (SELECT entry_id FROM master_list WHERE kind = 'staff'))),
    walk (turn, accepted, names, people) AS (
        SELECT 0::BIGINT, false, []::VARCHAR[], []::BIGINT[]
        UNION ALL
        SELECT a.turn,
               (list_contains(names, lower(username)) OR list_contains(people, staff_id)) IS NOT TRUE
                   AS free,
               if(free, names || [lower(username)], names),
               if(free AND staff_id IS NOT NULL, people || [staff_id], people)
        FROM walk w JOIN asked a ON a.turn = w.turn + 1)
SELECT len(names) AS user_id, seq, username, role, staff_id, active = 'true' AS is_active,
       requested_at AS created_at
FROM walk JOIN asked USING (turn)
WHERE accepted
