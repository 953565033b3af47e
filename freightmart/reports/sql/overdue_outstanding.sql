SELECT count(*) AS invoices, count(DISTINCT client_id) AS clients, sum(amount) AS amount,
       min(due_at) AS oldest_due
FROM ${loaded_invoices} WHERE status IN ('unpaid', 'overdue') AND due_at < DATE '2026-06-01'
