SELECT 'employees' AS table_name, employee_id AS row_id, 'role' AS column_name, role AS bad_value
FROM employees WHERE role NOT IN ('driver', 'manager', 'dispatcher', 'warehouse_worker')
UNION
SELECT 'vehicles', vehicle_id, 'type', type
FROM vehicles WHERE type NOT IN ('truck', 'van', 'motorcycle', 'trailer')
UNION
SELECT 'shipments', shipment_id, 'status', status
FROM shipments WHERE status NOT IN ('pending', 'in_transit', 'delivered', 'cancelled', 'returned')
UNION
SELECT 'shipment_items', item_id, 'quantity', quantity::VARCHAR
FROM shipment_items WHERE quantity <= 0
UNION
SELECT 'delivery_events', event_id, 'event_type', event_type
FROM delivery_events
WHERE event_type NOT IN ('created', 'picked_up', 'arrived_warehouse', 'departed_warehouse',
                         'out_for_delivery', 'delivered', 'failed_attempt', 'returned', 'cancelled')
UNION
SELECT 'invoices', invoice_id, 'status', status
FROM invoices WHERE status NOT IN ('unpaid', 'paid', 'overdue', 'cancelled')
