WITH
    blocked AS (
        SELECT customer_id FROM reservation SEMI JOIN reservation_room USING (reservation_id)
        UNION SELECT customer_id FROM reservation SEMI JOIN dining_order USING (reservation_id)
        UNION SELECT r.customer_id FROM reservation r JOIN invoice i USING (reservation_id)
              WHERE i.customer_id <> r.customer_id
        UNION SELECT r.customer_id FROM reservation r JOIN guest_feedback f USING (reservation_id)
              WHERE f.customer_id <> r.customer_id
        UNION SELECT e.customer_id FROM hall_event e JOIN invoice i USING (event_id)
              WHERE i.customer_id <> e.customer_id),
    judged AS (
        SELECT DISTINCT customer_id,
               CASE
                   WHEN customer_id NOT IN (SELECT customer_id FROM guest) THEN 'not_found'
                   WHEN customer_id IN (FROM blocked) THEN 'blocked'
                   ELSE 'deleted'
               END AS outcome
        FROM desk_request WHERE kind = 'drop_guest' AND customer_id IS NOT NULL)
SELECT customer_id, outcome,
       (SELECT count(*) FROM reservation WHERE customer_id = gone) AS reservations,
       (SELECT count(*) FROM hall_event WHERE customer_id = gone) AS hall_events,
       (SELECT count(*) FROM invoice WHERE customer_id = gone) AS invoices,
       (SELECT count(DISTINCT payment_id) FROM payment JOIN invoice USING (invoice_id)
        WHERE customer_id = gone) AS payments,
       (SELECT count(DISTINCT feedback_id) FROM guest_feedback WHERE customer_id = gone) AS reviews
FROM (SELECT *, if(outcome = 'deleted', customer_id, NULL) AS gone FROM judged)
