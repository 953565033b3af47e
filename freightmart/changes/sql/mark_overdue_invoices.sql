SELECT invoice_id, if(changed, 'overdue', status) AS status,
       if(changed, TIMESTAMP '2026-06-01', updated_at) AS updated_at,
       version + changed::INT AS version, changed
FROM (SELECT *, status = 'unpaid' AND due_at < DATE '2026-06-01' AS changed FROM invoices)
