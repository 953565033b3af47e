SELECT (row_number() OVER (ORDER BY overdue_invoices DESC, client_id))::INT AS position, *
FROM (
    SELECT client_id, company_name, count(*) AS overdue_invoices, sum(amount) AS overdue_amount
    FROM ${loaded_invoices} JOIN client_accounts USING (client_id)
    WHERE status = 'overdue' GROUP BY ALL
)
ORDER BY position LIMIT 10
