SELECT 'reservation' AS table_name, 'reservation_dates' AS rule_name, reservation_id AS row_id
FROM reservation WHERE check_out_date <= check_in_date
UNION SELECT 'hall_event', 'event_times', event_id FROM hall_event WHERE end_time <= start_time
UNION SELECT 'guest_feedback', 'rating_range', feedback_id FROM guest_feedback
      WHERE rating < 1 OR rating > 5
