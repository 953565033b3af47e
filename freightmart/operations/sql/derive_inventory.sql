SELECT origin_warehouse AS warehouse_id, item_id, shipment_id
FROM shipment_items JOIN shipments USING (shipment_id)
WHERE status IN ('pending', 'in_transit') AND origin_warehouse IS NOT NULL
