WITH live AS (
    SELECT *, row_number() OVER (PARTITION BY shipment_id, amount, currency, issued_at) AS nth
    FROM invoices WHERE status != 'cancelled'
)
SELECT shipment_id, 'unbilled' AS finding, client_id, 0::BIGINT AS invoices,
       NULL::DECIMAL(38, 2) AS amount
FROM shipments ANTI JOIN live USING (shipment_id) WHERE status = 'delivered'
UNION ALL
SELECT shipment_id, 'billed_twice', s.client_id, count(*), sum(amount)
FROM shipments s JOIN live USING (shipment_id) WHERE nth > 1 GROUP BY ALL
UNION ALL
SELECT shipment_id, 'wrong_client', s.client_id, count(*), sum(amount)
FROM shipments s JOIN live USING (shipment_id) WHERE live.client_id != s.client_id GROUP BY ALL
