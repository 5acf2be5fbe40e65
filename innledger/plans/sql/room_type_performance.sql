SELECT room_type_id, entry_name AS type_name, rate AS base_rate, capacity AS max_occupancy,
       count(DISTINCT room_id) AS rooms_owned,
       count(reservation_id) AS times_booked,
       CAST(ifnull(sum(check_out_date - check_in_date), 0) AS BIGINT) AS nights_sold,
       CAST(ifnull(sum(rate_applied * (check_out_date - check_in_date)), 0) AS DECIMAL(20,2))
           AS room_revenue,
       avg_rating,
       ifnull(reviews, 0) AS feedback_count
FROM room
JOIN master_list ON entry_id = room_type_id AND kind = 'room_type'
LEFT JOIN live_holds USING (room_id)
LEFT JOIN type_ratings USING (room_type_id)
GROUP BY ALL
