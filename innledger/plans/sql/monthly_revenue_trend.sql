SELECT *,
       CAST(sum(revenue) OVER timeline AS DECIMAL(20,2)) AS running_total,
       CAST(revenue - lag(revenue) OVER timeline AS DECIMAL(20,2)) AS change_on_month
FROM (
    SELECT strftime(issue_date, '%Y-%m') AS billing_month, count(*) AS invoices,
           CAST(sum(total_amount) AS DECIMAL(20,2)) AS revenue
    FROM invoice GROUP BY ALL)
WINDOW timeline AS (ORDER BY billing_month)
