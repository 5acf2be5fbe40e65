SELECT min(hall_name) AS hall_name, count(*) AS events_hosted,
       CAST(sum(booked_hours) AS BIGINT) AS total_hours,
       CAST(sum(hall_charge) AS DECIMAL(20,2)) AS hall_revenue,
       CAST(rank() OVER (ORDER BY hall_revenue DESC) AS INTEGER) AS revenue_rank
FROM event_bill e
GROUP BY lower(e.hall_name)
