-- Every stay with its room and restaurant charges.
SELECT
    r.*,
    CAST(check_out_date - check_in_date AS INTEGER) AS num_nights,
    CAST(num_nights * ifnull(rates, 0) AS DECIMAL(20,2)) AS room_charge,
    CAST(ifnull(prices, 0) AS DECIMAL(20,2)) AS dining_charge,
    CAST(room_charge + dining_charge AS DECIMAL(20,2)) AS total_charge
FROM reservation r,
LATERAL (SELECT sum(rate_applied) AS rates FROM reservation_room
         WHERE reservation_id = r.reservation_id),
LATERAL (SELECT sum(price_charged) AS prices FROM dining_order JOIN order_item USING (order_id)
         WHERE reservation_id = r.reservation_id)
