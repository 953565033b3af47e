-- Every shipment with its fact columns, and the code of the first check that it fails.
SELECT s.shipment_id, s.client_id, s.vehicle_id AS vehicle_key, s.route_id AS route_key,
       origin_warehouse AS origin_warehouse_key, dest_warehouse AS dest_warehouse_key, status,
       list_position(['pending', 'in_transit', 'delivered', 'cancelled', 'returned'], status)
           ::BIGINT AS status_key,
       scheduled_date, strftime(scheduled_date, '%Y%m%d')::INT AS scheduled_date_key,
       delivered_at,
       CASE WHEN year(delivered_at) BETWEEN 2020 AND 2030
            THEN strftime(delivered_at, '%Y%m%d')::INT END AS delivered_date_key,
       total_weight_kg, total_volume_m3, coalesce(lines, 0)::INT AS item_count,
       try_cast(value AS DECIMAL(14, 2)) AS declared_value_total, distance_km,
       (delivered_at::DATE - scheduled_date)::INT AS days_in_transit,
       CASE WHEN s.client_id NOT IN (SELECT client_id FROM ${first_client_versions})
                 OR status_key IS NULL OR year(scheduled_date) NOT BETWEEN 2020 AND 2030
                THEN 'P0002'
            WHEN abs(value) >= 1000000000000 THEN '22003'
            WHEN s.vehicle_id IS DISTINCT FROM v.vehicle_key
                 OR s.route_id IS DISTINCT FROM r.route_id
                 OR origin_warehouse IS DISTINCT FROM o.warehouse_id
                 OR dest_warehouse IS DISTINCT FROM d.warehouse_id
                THEN '23503'
       END AS error_code
FROM shipments s
LEFT JOIN (
    SELECT shipment_id, count(*) AS lines, sum(declared_value) AS value
    FROM shipment_items GROUP BY ALL
) i ON i.shipment_id = s.shipment_id
LEFT JOIN ${dim_vehicle} v ON v.vehicle_key = s.vehicle_id
LEFT JOIN routes r ON r.route_id = s.route_id
LEFT JOIN warehouses o ON o.warehouse_id = origin_warehouse
LEFT JOIN warehouses d ON d.warehouse_id = dest_warehouse
