SELECT
    customer_id, email, phone,
    count(*) AS open_invoices,
    CAST(sum(due) AS DECIMAL(20,2)) AS balance_due,
    max(age) AS oldest_days,
    CAST(sum(if(age < 0, due, 0)) AS DECIMAL(20,2)) AS not_due,
    CAST(sum(if(age BETWEEN 0 AND 30, due, 0)) AS DECIMAL(20,2)) AS days_0_30,
    CAST(sum(if(age BETWEEN 31 AND 60, due, 0)) AS DECIMAL(20,2)) AS days_31_60,
    CAST(sum(if(age BETWEEN 61 AND 90, due, 0)) AS DECIMAL(20,2)) AS days_61_90,
    CAST(sum(if(age > 90, due, 0)) AS DECIMAL(20,2)) AS days_over_90
FROM (SELECT *, balance_due AS due, days_since_issue AS age FROM outstanding_invoices)
WHERE due > 0
GROUP BY ALL
