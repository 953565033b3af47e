-- Every data line with the first rule that it breaks on its own, if any.
WITH off_domain AS (
    SELECT line_id FROM ${line_cells}
    WHERE CASE table_name || '.' || column_name
        WHEN 'employees.role'
            THEN value NOT IN ('driver', 'manager', 'dispatcher', 'warehouse_worker')
        WHEN 'vehicles.type' THEN value NOT IN ('truck', 'van', 'motorcycle', 'trailer')
        WHEN 'shipments.status'
            THEN value NOT IN ('pending', 'in_transit', 'delivered', 'cancelled', 'returned')
        WHEN 'shipment_items.quantity' THEN try_cast(value AS INT) <= 0
        WHEN 'delivery_events.event_type'
            THEN value NOT IN ('created', 'picked_up', 'arrived_warehouse', 'departed_warehouse',
                'out_for_delivery', 'delivered', 'failed_attempt', 'returned', 'cancelled')
        WHEN 'invoices.status' THEN value NOT IN ('unpaid', 'paid', 'overdue', 'cancelled')
    END
)
SELECT line_id, folder, table_name,
       CASE WHEN line_id IN (SELECT line_id FROM ${check_types}) THEN 'format'
            WHEN line_id IN (SELECT line_id FROM ${check_not_null}) THEN 'missing'
            WHEN line_id IN (FROM off_domain) THEN 'domain' END AS fault
FROM ${split_lines}
