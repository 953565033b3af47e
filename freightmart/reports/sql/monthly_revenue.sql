SELECT year(issued_at)::SMALLINT AS year, month(issued_at)::SMALLINT AS month_num,
       monthname(issued_at) AS month_name, count(*) AS invoices_issued,
       sum(amount) AS total_amount_kzt, count(*) FILTER (status = 'paid') AS paid_count,
       count(*) FILTER (status = 'overdue') AS overdue_count,
       sum(amount) FILTER (status = 'overdue') AS overdue_amount_kzt,
       round(100 * sum(days_to_pay) // nullif(count(days_to_pay), 0) * 0.01, 1)
           ::DECIMAL(12, 1) AS avg_days_to_pay
FROM ${loaded_invoices} WHERE issued_at >= DATE '2024-01-01'
GROUP BY ALL ORDER BY year, month_num
