WITH lists (table_name, domain, keys_before, labels) AS (
    VALUES ('dim_vehicle_type', NULL, 0, ['truck', 'van', 'motorcycle', 'trailer']),
           ('dim_employee_role', NULL, 0, ['driver', 'manager', 'dispatcher', 'warehouse_worker']),
           ('dim_status', 'shipment', 0,
            ['pending', 'in_transit', 'delivered', 'cancelled', 'returned']),
           ('dim_status', 'invoice', 5, ['unpaid', 'paid', 'overdue', 'cancelled'])
), uses (list, value) AS (
    SELECT 'dim_vehicle_type', type FROM vehicles
    UNION ALL SELECT 'dim_employee_role', role FROM employees
    UNION ALL SELECT 'shipment', status FROM shipments
    UNION ALL SELECT 'invoice', status FROM invoices
)
SELECT table_name, (keys_before + list_position(labels, label))::BIGINT AS lookup_key,
       domain, label,
       (SELECT count(*) FROM uses WHERE list = coalesce(domain, table_name) AND value = label)
           AS source_rows
FROM lists, unnest(labels) AS entries (label)
