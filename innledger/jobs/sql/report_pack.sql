SELECT 'customer_lifetime_value' AS report_name, count(*) AS row_count FROM customer_lifetime_value
UNION ALL SELECT 'hall_revenue_rank', count(*) FROM hall_revenue_rank
UNION ALL SELECT 'stays_without_dining', count(*) FROM stays_without_dining
UNION ALL SELECT 'monthly_revenue_trend', count(*) FROM monthly_revenue_trend
UNION ALL SELECT 'never_booked_rooms', count(*) FROM never_booked_rooms
UNION ALL SELECT 'double_bookings', count(*) FROM double_bookings
UNION ALL SELECT 'rating_breakdown', count(*) FROM rating_breakdown
UNION ALL SELECT 'revenue_by_stream', count(*) FROM revenue_by_stream
UNION ALL SELECT 'above_average_spenders', count(*) FROM above_average_spenders
UNION ALL SELECT 'daily_occupancy', count(*) FROM daily_occupancy
