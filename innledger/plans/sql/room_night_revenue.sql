SELECT room_type_id, strftime(month_end, '%Y-%m') AS stay_month, sold AS nights_sold,
       CAST(cents * 0.01 AS DECIMAL(20,2)) AS room_revenue,
       available AS nights_available,
       CAST((2000 * sold + available) // (2 * available) * 0.1 AS DECIMAL(20,1)) AS occupancy_rate,
       CAST((2 * cents + sign(cents) * sold) // (2 * sold) * 0.01 AS DECIMAL(20,2)) AS average_rate,
       CAST((2 * cents + sign(cents) * available) // (2 * available) * 0.01 AS DECIMAL(20,2))
           AS revenue_per_room
FROM (
    SELECT room_type_id, last_day(night) AS month_end, rooms * day(last_day(night)) AS available,
           count(*) AS sold, CAST(sum(rate_applied) * 100 AS BIGINT) AS cents
    FROM (
        SELECT *, unnest(range(check_in_date, check_out_date, INTERVAL 1 DAY)) AS night
        FROM live_holds)
    JOIN (SELECT *, count(*) OVER (PARTITION BY room_type_id) AS rooms FROM room) USING (room_id)
    JOIN master_list ON entry_id = room_type_id AND kind = 'room_type'
    GROUP BY ALL
)
