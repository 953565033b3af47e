WITH requests AS (FROM change_feed WHERE change_kind = 'delete'),
gone_shipments AS (
    SELECT shipment_id FROM shipments
    SEMI JOIN requests USING (shipment_id) ANTI JOIN invoices USING (shipment_id)
), gone_warehouses AS (
    SELECT warehouse_id FROM warehouses SEMI JOIN requests USING (warehouse_id)
), gone_items AS (
    SELECT item_id, r.item_id IS NOT NULL AS requested
    FROM shipment_items LEFT JOIN (SELECT DISTINCT item_id FROM requests) r USING (item_id)
    WHERE requested OR shipment_id IN (FROM gone_shipments)
)
SELECT 'shipments' AS table_name, shipment_id AS row_id, true AS requested FROM gone_shipments
UNION SELECT 'warehouses', warehouse_id, true FROM gone_warehouses
UNION SELECT 'shipment_items', item_id, requested FROM gone_items
UNION SELECT 'delivery_events', event_id, false FROM delivery_events
      WHERE shipment_id IN (FROM gone_shipments)
UNION SELECT 'warehouse_inventory', inventory_id, false FROM warehouse_inventory
      WHERE warehouse_id IN (FROM gone_warehouses) OR item_id IN (SELECT item_id FROM gone_items)
