WITH RECURSIVE
    clash (stay, other) AS (
        SELECT booking_a, booking_b FROM double_bookings
        UNION SELECT booking_b, booking_a FROM double_bookings),
    reach (stay, other) AS (
        SELECT stay, stay FROM clash
        UNION SELECT reach.stay, clash.other FROM reach JOIN clash ON clash.stay = reach.other)
SELECT stay AS reservation_id, min(other) AS case_id, count(*) AS case_size,
       (SELECT count(*) FROM clash WHERE clash.stay = reach.stay) AS clashes_with
FROM reach
GROUP BY stay
