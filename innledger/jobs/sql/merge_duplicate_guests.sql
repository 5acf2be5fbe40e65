WITH members AS (
    SELECT *, customer_id <> master_id AS removed,
        (SELECT count(*) FROM reservation o WHERE o.customer_id = g.customer_id) AS stays,
        (SELECT count(*) FROM hall_event o WHERE o.customer_id = g.customer_id) AS hosted,
        (SELECT count(*) FROM invoice o WHERE o.customer_id = g.customer_id) AS bills,
        (SELECT count(DISTINCT feedback_id) FROM guest_feedback o WHERE o.customer_id = g.customer_id) AS reviews
    FROM guest g JOIN duplicate_guest_groups USING (customer_id)
)
SELECT master_id AS customer_id,
       first(full_name ORDER BY replace(coalesce(full_name, ''), ' ', '') = '', m.customer_id) AS full_name,
       first(email ORDER BY replace(coalesce(email, ''), ' ', '') = '', m.customer_id) AS email,
       first(phone ORDER BY replace(coalesce(phone, ''), ' ', '') = '', m.customer_id) AS phone,
       first(id_number ORDER BY replace(coalesce(id_number, ''), ' ', '') = '', m.customer_id) AS id_number,
       first(nationality ORDER BY replace(coalesce(nationality, ''), ' ', '') = '', m.customer_id) AS nationality,
       count(*) - 1 AS records_removed,
       sum(if(removed, stays, 0))::BIGINT AS reservations_moved,
       sum(if(removed, hosted, 0))::BIGINT AS events_moved,
       sum(if(removed, bills, 0))::BIGINT AS invoices_moved,
       sum(if(removed, reviews, 0))::BIGINT AS reviews_moved
FROM members m GROUP BY master_id
