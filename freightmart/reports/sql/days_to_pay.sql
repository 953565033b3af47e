SELECT if(grouping(status) = 1, 'client', 'status') AS grouped_by, client_id, status,
       count(*) AS invoices, count(days_to_pay) AS measured,
       round(100 * sum(days_to_pay) // nullif(count(days_to_pay), 0) * 0.01, 1)
           ::DECIMAL(12, 1) AS avg_days_to_pay
FROM ${loaded_invoices} GROUP BY GROUPING SETS (client_id, status)
