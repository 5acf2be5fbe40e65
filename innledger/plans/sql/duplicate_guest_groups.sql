WITH RECURSIVE
    contact AS (
        SELECT customer_id, detail, lower(trim(value, ' ')) AS value
        FROM guest UNPIVOT (value FOR detail IN (email, phone, id_number))),
    link (person, other) AS (
        SELECT a.customer_id, b.customer_id FROM contact a JOIN contact b USING (detail, value)
        WHERE value <> ''),
    reach (person, other) AS (
        SELECT customer_id, customer_id FROM guest
        UNION SELECT reach.person, link.other FROM reach JOIN link ON link.person = reach.other)
SELECT person AS customer_id, min(other) AS master_id, count(*) AS group_size FROM reach GROUP BY ALL
