SELECT entry_id AS room_type_id, entry_name AS type_name, ifnull(reviews, 0) AS reviews,
       ifnull(excellent, 0) AS excellent, ifnull(good, 0) AS good,
       ifnull(needs_attention, 0) AS needs_attention, avg_rating
FROM master_list LEFT JOIN type_ratings r ON r.room_type_id = entry_id
WHERE kind = 'room_type'
