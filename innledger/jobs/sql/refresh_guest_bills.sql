SELECT b.reservation_id,
       CAST(total_charge - ifnull(sum(price_charged), 0) AS DECIMAL(20,2)) AS previous_total,
       total_charge, count(DISTINCT order_id) AS new_orders
FROM guest_bill b
LEFT JOIN dining_order o ON o.reservation_id = b.reservation_id AND order_time >= TIMESTAMP '2026-08-01'
LEFT JOIN order_item USING (order_id)
GROUP BY b.reservation_id, total_charge
