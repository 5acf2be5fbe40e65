SELECT revenue_stream, CAST(amount AS DECIMAL(20,2)) AS amount
FROM (VALUES
    ('Rooms', (SELECT sum(rate_applied * (check_out_date - check_in_date)) FROM live_holds)),
    ('Dining', (SELECT sum(price_charged) FROM order_item)),
    ('Events', (SELECT sum(hall_charge) FROM event_bill WHERE lower(status) <> 'cancelled'))
) streams (revenue_stream, amount)
