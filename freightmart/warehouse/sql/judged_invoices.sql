-- Every invoice with its fact columns, and the code of the first check that it fails.
SELECT invoice_id, shipment_id, client_id, issued_at, due_at, paid_at, status, amount,
       strftime(issued_at, '%Y%m%d')::INT AS issued_date_key,
       strftime(due_at, '%Y%m%d')::INT AS due_date_key,
       CASE WHEN year(paid_at) BETWEEN 2020 AND 2030
            THEN strftime(paid_at, '%Y%m%d')::INT END AS paid_date_key,
       5 + list_position(['unpaid', 'paid', 'overdue', 'cancelled'], status)::BIGINT AS status_key,
       (paid_at - issued_at)::INT AS days_to_pay,
       if(status_key IN (6, 8), greatest(DATE '2026-06-01' - due_at, 0), 0)::INT AS days_overdue,
       CASE WHEN client_id NOT IN (SELECT client_id FROM ${first_client_versions})
                 OR status_key IS NULL OR year(issued_at) NOT BETWEEN 2020 AND 2030
                THEN 'P0002'
            WHEN year(due_at) NOT BETWEEN 2020 AND 2030 THEN 'P0001'
       END AS error_code
FROM invoices
