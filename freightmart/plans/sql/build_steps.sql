-- The tables that a build loads, in order.
SELECT generate_subscripts(names, 1)::INT AS step, 'dwh.' || unnest(names) AS target_table
FROM (SELECT ['dim_geography', 'dim_client', 'dim_warehouse', 'dim_vehicle', 'dim_employee',
              'dim_route', 'fact_shipments', 'fact_invoices', 'bridge_shipment_employees'] AS names)
