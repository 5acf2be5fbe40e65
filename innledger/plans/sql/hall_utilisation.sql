WITH
    held AS (FROM hall_event WHERE lower(status) <> 'cancelled' AND end_time > start_time),
    stretch AS (
        SELECT hall_id,
               epoch_us(lead(instant) OVER (PARTITION BY hall_id ORDER BY instant)) - epoch_us(instant)
                   AS micros,
               (SELECT count(*) FROM held
                WHERE hall_id = edge.hall_id AND start_time <= instant AND instant < end_time) AS running
        FROM (SELECT hall_id, start_time FROM held UNION SELECT hall_id, end_time FROM held)
            edge (hall_id, instant))
SELECT entry_id AS hall_id,
       count(event_id) AS events_hosted,
       count(*) FILTER (expected_guests > capacity) AS over_capacity,
       if(capacity > 0, sum(expected_guests) / count(event_id) / capacity, NULL) AS mean_fill,
       (SELECT CAST(ifnull(sum(micros), 0) // 60000000 AS BIGINT) FROM stretch
        WHERE hall_id = entry_id AND running > 0) AS busy_minutes,
       (SELECT ifnull(max(running), 0) FROM stretch WHERE hall_id = entry_id) AS peak_events
FROM master_list LEFT JOIN held ON held.hall_id = entry_id
WHERE kind = 'hall'
GROUP BY entry_id, capacity
