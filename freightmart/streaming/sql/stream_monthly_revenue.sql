SELECT date_trunc('month', issued_at)::DATE AS month_start, currency, count(*) AS invoices_issued,
       sum(amount) AS total_amount, count(*) FILTER (status = 'paid') AS paid_count,
       count(*) FILTER (status = 'overdue') AS overdue_count,
       sum(amount) FILTER (status = 'overdue') AS overdue_amount
FROM invoices GROUP BY ALL
