-- The reviews of each room type, counted once per room of the stay. Halves round away from zero.
SELECT
    room_type_id,
    count(*) AS reviews,
    count(*) FILTER (rating = 5) AS excellent,
    count(*) FILTER (rating = 4) AS good,
    count(*) FILTER (rating <= 3) AS needs_attention,
    CAST(CAST((200 * sum(rating) + sign(sum(rating)) * reviews) // (2 * reviews) AS BIGINT) * 0.01
        AS DECIMAL(20,2)) AS avg_rating
FROM (SELECT DISTINCT * FROM guest_feedback)
JOIN reservation_room USING (reservation_id)
JOIN room USING (room_id)
GROUP BY room_type_id
