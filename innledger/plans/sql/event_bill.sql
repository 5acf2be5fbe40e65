SELECT event_id, customer_id, full_name, event_name, event_type, entry_name AS hall_name, capacity,
       expected_guests, start_time, end_time,
       date_sub('hour', start_time, end_time) AS booked_hours,
       rate AS hourly_rate,
       CAST(rate * booked_hours AS DECIMAL(20,2)) AS hall_charge,
       status
FROM hall_event
JOIN guest USING (customer_id)
JOIN master_list ON entry_id = hall_id AND kind = 'hall'
