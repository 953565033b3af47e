-- The natural key of every row that a build loads.
SELECT 'dwh.dim_geography' AS target_table, [city, country] AS natural_key FROM ${places}
UNION ALL SELECT 'dwh.dim_client', [client_id::VARCHAR] FROM ${first_client_versions}
UNION ALL SELECT 'dwh.dim_warehouse', [warehouse_id::VARCHAR] FROM warehouses
UNION ALL SELECT 'dwh.dim_vehicle', [vehicle_key::VARCHAR] FROM ${dim_vehicle}
UNION ALL SELECT 'dwh.dim_employee', [employee_key::VARCHAR] FROM ${dim_employee}
UNION ALL SELECT 'dwh.dim_route', [route_id::VARCHAR] FROM routes
UNION ALL SELECT 'dwh.fact_shipments', [shipment_id::VARCHAR] FROM ${loaded_shipments}
UNION ALL SELECT 'dwh.fact_invoices', [invoice_id::VARCHAR] FROM ${loaded_invoices}
UNION ALL SELECT 'dwh.bridge_shipment_employees', [shipment_id::VARCHAR, employee_key::VARCHAR]
          FROM ${shipment_handlers}
