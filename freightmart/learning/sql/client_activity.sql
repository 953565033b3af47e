-- The measures by which clients are segmented.
SELECT client_id, count(*) AS shipments,
       greatest(DATE '2026-06-01' - max(scheduled_date), 0)::INT AS idle_days,
       (SELECT greatest(sum(amount), 0) FROM invoices WHERE client_id = s.client_id) AS invoiced
FROM shipments s SEMI JOIN client_accounts USING (client_id) GROUP BY client_id
