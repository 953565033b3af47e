WITH requests AS (FROM change_feed WHERE change_kind = 'delete')
SELECT *, blocking_shipments + blocking_invoices = 0 AS allowed
FROM (
    SELECT 'client_accounts' AS table_name, client_id AS row_id,
           (SELECT count(*) FROM shipments WHERE client_id = c.client_id) AS blocking_shipments,
           (SELECT count(*) FROM invoices WHERE client_id = c.client_id) AS blocking_invoices
    FROM client_accounts c SEMI JOIN requests USING (client_id)
    UNION ALL
    SELECT 'shipments', shipment_id, 0,
           (SELECT count(*) FROM invoices WHERE shipment_id = s.shipment_id)
    FROM shipments s SEMI JOIN requests USING (shipment_id)
)
