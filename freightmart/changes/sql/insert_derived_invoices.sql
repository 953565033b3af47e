SELECT row_number() OVER (ORDER BY shipment_id)
           + (SELECT coalesce(max(invoice_id), 0) FROM invoices) AS invoice_id,
       * REPLACE (amount::DECIMAL(12, 2) AS amount), NULL::TIMESTAMP AS updated_at, 1 AS version
FROM ${derive_invoices}
WHERE shipment_id NOT IN (SELECT shipment_id FROM invoices)
  AND client_id IN (SELECT client_id FROM client_accounts) AND abs(amount) < 10000000000
