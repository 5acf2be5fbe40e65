SELECT room_id, min(night) AS free_from, max(night) + 1 AS free_until,
       CAST(count(*) AS INTEGER) AS nights
FROM (
    SELECT *, night - CAST(row_number() OVER (PARTITION BY room_id ORDER BY night) AS INTEGER) AS run
    FROM (
        SELECT room_id, DATE '2026-08-07' + CAST(unnest(range(147)) AS INTEGER) AS night
        FROM sellable_rooms
    ) n
    WHERE NOT EXISTS (
        FROM live_holds WHERE room_id = n.room_id AND check_in_date <= night AND night < check_out_date)
)
GROUP BY room_id, run
