SELECT r.* REPLACE (spelling AS status),
       CAST(check_out_date - check_in_date AS INTEGER) AS num_nights,
       strftime(check_in_date, '%Y-%m') AS arrival_month
FROM reservation r
LEFT JOIN (VALUES ('Confirmed'), ('Checked_In'), ('Completed'), ('Cancelled')) listed (spelling)
    ON lower(spelling) = lower(r.status)
WHERE check_out_date > check_in_date AND (r.status IS NULL OR spelling IS NOT NULL)
