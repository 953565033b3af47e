-- The invoices whose risk of late payment is scored.
SELECT invoice_id, coalesce(paid_at > due_at, true) AS paid_late
FROM invoices
WHERE issued_at >= DATE '2025-07-01' AND due_at < DATE '2026-06-01'
  AND if(status = 'paid', paid_at IS NOT NULL, status IN ('unpaid', 'overdue'))
