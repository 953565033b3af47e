WITH expected AS ${derive_inventory},
booked AS (
    SELECT warehouse_id, item_id, min(stored_at) AS stored_at
    FROM warehouse_inventory WHERE removed_at IS NULL GROUP BY ALL
)
SELECT warehouse_id, item_id, 'not_booked' AS finding, shipment_id, NULL::TIMESTAMP AS stored_at
FROM expected ANTI JOIN booked USING (warehouse_id, item_id)
UNION ALL
SELECT warehouse_id, item_id, if(shipment_id IS NULL, 'unknown_item', 'not_expected'),
       shipment_id, stored_at
FROM booked ANTI JOIN expected USING (warehouse_id, item_id)
LEFT JOIN shipment_items USING (item_id)
