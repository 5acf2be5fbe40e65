SELECT customer_id, full_name, count(*) AS stays,
       CAST(sum(check_out_date - check_in_date) AS BIGINT) AS total_nights
FROM reservation JOIN guest USING (customer_id) ANTI JOIN dining_order USING (reservation_id)
GROUP BY ALL
