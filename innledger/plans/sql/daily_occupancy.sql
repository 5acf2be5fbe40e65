SELECT *, CAST((2000 * rooms_occupied + rooms_available) // nullif(2 * rooms_available, 0) * 0.1
               AS DECIMAL(20,1)) AS occupancy_rate
FROM (
    SELECT stay_date,
           (SELECT count(*) FROM live_holds WHERE stay_date BETWEEN check_in_date AND check_out_date - 1)
               AS rooms_occupied,
           (SELECT count(room_id) FROM room) AS rooms_available
    FROM (SELECT make_date(2026, 8, day) AS stay_date FROM range(1, 32) days (day))
)
