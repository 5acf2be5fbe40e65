SELECT g.customer_id, stays.*, events.*, money.*, ratings.*
FROM guest g,
LATERAL (
    SELECT count(*) AS stays, CAST(ifnull(sum(check_out_date - check_in_date), 0) AS BIGINT) AS nights,
           max(check_in_date) AS last_check_in
    FROM reservation WHERE customer_id = g.customer_id AND lower(status) <> 'cancelled') stays,
LATERAL (
    SELECT count(*) AS hall_events
    FROM hall_event WHERE customer_id = g.customer_id AND lower(status) <> 'cancelled') events,
LATERAL (
    SELECT CAST(ifnull(sum(total_amount), 0) AS DECIMAL(20,2)) AS invoiced,
           CAST(ifnull(sum(amount_received), 0) AS DECIMAL(20,2)) AS received
    FROM invoice_balances WHERE customer_id = g.customer_id) money,
LATERAL (
    SELECT count(*) AS reviews,
           CAST(CAST((200 * sum(rating) + count(*)) // nullif(2 * count(*), 0) AS BIGINT) * 0.01
               AS DECIMAL(20,2)) AS avg_rating
    FROM (SELECT DISTINCT * FROM guest_feedback)
    WHERE customer_id = g.customer_id AND rating BETWEEN 1 AND 5) ratings
