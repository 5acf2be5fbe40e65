SELECT seq,
       row_number() OVER (ORDER BY seq) + (SELECT ifnull(max(event_id), 0) FROM hall_event) AS event_id,
       customer_id, entry_id AS hall_id, event_name, event_type, start_time, end_time,
       TRY_CAST(guests AS INTEGER) AS expected_guests, spelling AS status
FROM (
    SELECT *, form ->> 'event_name' AS event_name, form ->> 'event_type' AS event_type,
           try_strptime(form ->> 'start_time', '%Y-%m-%d %H:%M:%S') AS start_time,
           try_strptime(form ->> 'end_time', '%Y-%m-%d %H:%M:%S') AS end_time,
           if(json_exists(form, 'expected_guests'), form ->> 'expected_guests', '1') AS guests,
           if(json_exists(form, 'status'), form ->> 'status', 'Pending_Deposit') AS sent_status
    FROM desk_forms WHERE kind = 'add_event')
LEFT JOIN (VALUES ('Pending_Deposit'), ('Confirmed'), ('Completed'), ('Cancelled')) listed (spelling)
    ON lower(spelling) = lower(sent_status)
WHERE customer_id IN (SELECT customer_id FROM guest)
  AND entry_id IN (SELECT entry_id FROM master_list WHERE kind = 'hall')
  AND length(event_name) <= 150 AND ifnull(length(event_type), 0) <= 50
  AND strftime(start_time, '%Y-%m-%d %H:%M:%S') = (form ->> 'start_time')
  AND strftime(end_time, '%Y-%m-%d %H:%M:%S') = (form ->> 'end_time')
  AND end_time > start_time
  AND regexp_full_match(guests, '[0-9]{1,9}')
  AND (sent_status IS NULL OR spelling IS NOT NULL)
