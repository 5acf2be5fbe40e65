WITH
    edit AS (
        SELECT seq, customer_id, form,
               list_count(form ->> ['full_name', 'email', 'phone', 'id_number']) AS filled
        FROM desk_forms
        WHERE kind = 'edit_guest' AND customer_id IS NOT NULL AND form IS NOT NULL
          AND filled = len(list_intersect(json_keys(form), ['full_name', 'email', 'phone', 'id_number']))),
    history AS (
        SELECT NULL AS seq, customer_id, to_json(g) AS form, 4 AS filled FROM guest g
        UNION ALL FROM edit),
    applied AS (
        FROM history QUALIFY max(filled) OVER (PARTITION BY customer_id ORDER BY seq NULLS FIRST) = 4)
SELECT customer_id,
       any_value(form ->> 'full_name' ORDER BY seq DESC NULLS LAST) AS full_name,
       any_value(form ->> 'email' ORDER BY seq DESC NULLS LAST) AS email,
       any_value(form ->> 'phone' ORDER BY seq DESC NULLS LAST) AS phone,
       any_value(form ->> 'id_number' ORDER BY seq DESC NULLS LAST) AS id_number,
       first(form ->> 'nationality' ORDER BY seq DESC NULLS LAST)
           FILTER (json_exists(form, 'nationality')) AS nationality,
       max(seq) AS last_seq
FROM applied
GROUP BY customer_id
