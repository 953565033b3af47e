SELECT (row_number() OVER (ORDER BY overdue_invoices DESC, overdue_amount DESC, shipment_id))::INT
           AS position,
       shipment_id, name AS route_name, status, overdue_invoices, overdue_amount
FROM (
    SELECT shipment_id, count(*) AS overdue_invoices, sum(amount) AS overdue_amount
    FROM ${loaded_invoices} WHERE status = 'overdue' GROUP BY ALL
)
JOIN ${loaded_shipments} USING (shipment_id)
LEFT JOIN routes ON route_id = route_key
ORDER BY position LIMIT 20
