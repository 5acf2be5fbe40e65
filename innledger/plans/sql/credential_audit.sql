SELECT seq, form ->> 'username' AS username, form ->> 'role' AS role, staff_id,
       if(json_exists(form, 'is_active'), form ->> 'is_active', 'true') AS is_active,
       (form ->> 'password_hash')[:7] AS hash_prefix,
       ifnull(hash_prefix[:4] IN ('$2a$', '$2b$'), false) AS hash_ok
FROM desk_forms
WHERE kind = 'add_login' AND form IS NOT NULL
