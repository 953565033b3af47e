WITH requests AS (FROM change_feed WHERE change_kind = 'delete'),
gone (parent, old_id) AS (
    SELECT 'employee', employee_id FROM employees SEMI JOIN requests USING (employee_id)
    UNION SELECT 'vehicle', vehicle_id FROM vehicles SEMI JOIN requests USING (vehicle_id)
    UNION SELECT 'route', route_id FROM routes SEMI JOIN requests USING (route_id)
    UNION SELECT 'warehouse', warehouse_id FROM warehouses SEMI JOIN requests USING (warehouse_id)
), links (table_name, row_id, column_name, old_id, parent, version) AS (
    SELECT 'vehicles', vehicle_id, 'assigned_driver', assigned_driver, 'employee', version
    FROM vehicles ANTI JOIN requests USING (vehicle_id)
    UNION
    SELECT 'delivery_events', event_id, 'employee_id', employee_id, 'employee', NULL
    FROM delivery_events
    UNION
    SELECT 'shipments', shipment_id,
           unnest(['vehicle_id', 'route_id', 'origin_warehouse', 'dest_warehouse']),
           unnest([vehicle_id, route_id, origin_warehouse, dest_warehouse]),
           unnest(['vehicle', 'route', 'warehouse', 'warehouse']), version
    FROM shipments
)
SELECT table_name, row_id, column_name, old_id,
       (version + count(*) OVER (PARTITION BY table_name, row_id))::INT AS new_version
FROM links SEMI JOIN gone USING (parent, old_id)
