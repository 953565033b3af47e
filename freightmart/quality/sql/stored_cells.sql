-- Every value of every stored row as text, beside its declaration. Copies count once.
WITH cells (table_name, row_id, column_name, value) AS (
    SELECT 'client_accounts', *
    FROM (SELECT DISTINCT client_id AS row_id, COLUMNS(*)::VARCHAR FROM client_accounts)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'warehouses', *
    FROM (SELECT DISTINCT warehouse_id AS row_id, COLUMNS(*)::VARCHAR FROM warehouses)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'employees', *
    FROM (SELECT DISTINCT employee_id AS row_id, COLUMNS(*)::VARCHAR FROM employees)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'vehicles', *
    FROM (SELECT DISTINCT vehicle_id AS row_id, COLUMNS(*)::VARCHAR FROM vehicles)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'routes', *
    FROM (SELECT DISTINCT route_id AS row_id, COLUMNS(*)::VARCHAR FROM routes)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'shipments', *
    FROM (SELECT DISTINCT shipment_id AS row_id, COLUMNS(*)::VARCHAR FROM shipments)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'shipment_items', *
    FROM (SELECT DISTINCT item_id AS row_id, COLUMNS(*)::VARCHAR FROM shipment_items)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'delivery_events', *
    FROM (SELECT DISTINCT event_id AS row_id, COLUMNS(*)::VARCHAR FROM delivery_events)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'invoices', *
    FROM (SELECT DISTINCT invoice_id AS row_id, COLUMNS(*)::VARCHAR FROM invoices)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
    UNION ALL
    SELECT 'warehouse_inventory', *
    FROM (SELECT DISTINCT inventory_id AS row_id, COLUMNS(*)::VARCHAR FROM warehouse_inventory)
    UNPIVOT INCLUDE NULLS (cell FOR heading IN (* EXCLUDE (row_id)))
)
SELECT * FROM cells JOIN ${declared_columns} USING (table_name, column_name)
