SELECT DISTINCT event_id, e.shipment_id, e.employee_id, event_type, occurred_at,
       CASE WHEN event_id IN (SELECT row_id FROM ${check_domain}
                              WHERE table_name = 'delivery_events') THEN 'bad_type'
            WHEN s.shipment_id IS NULL THEN 'unknown_shipment'
            WHEN e.employee_id IS DISTINCT FROM m.employee_id THEN 'unknown_employee'
            ELSE 'loaded' END AS outcome
FROM delivery_events e
LEFT JOIN shipments s ON s.shipment_id = e.shipment_id
LEFT JOIN employees m ON m.employee_id = e.employee_id
