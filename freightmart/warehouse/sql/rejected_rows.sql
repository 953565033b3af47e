-- The reject log of one build, without its messages.
SELECT 'public.clients' AS source_table, client_id::VARCHAR AS source_id,
       'dwh.dim_client' AS target_table, 'P0001' AS error_code
FROM client_accounts ANTI JOIN ${first_client_versions} USING (client_id)
UNION ALL
SELECT 'public.vehicles', vehicle_id::VARCHAR, 'dwh.dim_vehicle', 'P0001'
FROM vehicles ANTI JOIN ${dim_vehicle} ON vehicle_key = vehicle_id
UNION ALL
SELECT 'public.employees', employee_id::VARCHAR, 'dwh.dim_employee',
       if(role IN ('driver', 'manager', 'dispatcher', 'warehouse_worker'), '22001', 'P0001')
FROM employees ANTI JOIN ${dim_employee} ON employee_key = employee_id
UNION ALL
SELECT 'public.shipments', shipment_id::VARCHAR, 'dwh.fact_shipments', error_code
FROM ${judged_shipments} WHERE error_code IS NOT NULL
UNION ALL
SELECT 'public.invoices', invoice_id::VARCHAR, 'dwh.fact_invoices', error_code
FROM ${judged_invoices} WHERE error_code IS NOT NULL
UNION ALL
SELECT 'public.delivery_events',
       format('shipment_id={}/employee_id={}', shipment_id, employee_key),
       'dwh.bridge_shipment_employees', error_code
FROM ${judged_handlers} WHERE error_code IS NOT NULL
