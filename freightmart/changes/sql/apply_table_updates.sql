WITH feed AS (SELECT DISTINCT * FROM edit_feed),
stored AS (
    SELECT 'warehouses' AS table_name, warehouse_id AS row_id, capacity_m3, is_active, updated_at,
           version
    FROM warehouses
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, employee_id AS row_id, role, is_active, updated_at, version
    FROM employees
    UNION ALL BY NAME
    SELECT 'vehicles' AS table_name, vehicle_id AS row_id, assigned_driver, is_available,
           updated_at, version
    FROM vehicles
    UNION ALL BY NAME
    SELECT 'routes' AS table_name, route_id AS row_id, distance_km, estimated_hours, updated_at,
           version
    FROM routes
    UNION ALL BY NAME
    SELECT 'shipments' AS table_name, shipment_id AS row_id, vehicle_id, route_id, updated_at,
           version
    FROM shipments
    UNION ALL BY NAME
    SELECT 'warehouse_inventory' AS table_name, inventory_id AS row_id, removed_at, slot_label,
           updated_at, version
    FROM warehouse_inventory
), edits AS (
    SELECT 'warehouses' AS table_name, warehouse_id AS row_id, capacity_m3, is_active, changed_at,
           change_id, capacity_m3 IS NOT NULL AND is_active IS NOT NULL AS sound
    FROM feed WHERE change_kind = 'warehouse_update'
    UNION ALL BY NAME
    SELECT 'employees' AS table_name, employee_id AS row_id, role, is_active, changed_at, change_id,
           role IN ('driver', 'manager', 'dispatcher', 'warehouse_worker')
               AND is_active IS NOT NULL AS sound
    FROM feed WHERE change_kind = 'employee_update'
    UNION ALL BY NAME
    SELECT 'vehicles' AS table_name, vehicle_id AS row_id, assigned_driver, is_available,
           changed_at, change_id,
           (assigned_driver IS NULL OR assigned_driver IN (SELECT employee_id FROM employees))
               AND is_available IS NOT NULL AS sound
    FROM feed WHERE change_kind = 'vehicle_update'
    UNION ALL BY NAME
    SELECT 'routes' AS table_name, route_id AS row_id, distance_km, estimated_hours, changed_at,
           change_id, true AS sound
    FROM feed WHERE change_kind = 'route_update'
    UNION ALL BY NAME
    SELECT 'shipments' AS table_name, shipment_id AS row_id, vehicle_id, route_id, changed_at,
           change_id,
           (vehicle_id IS NULL OR vehicle_id IN (SELECT vehicle_id FROM vehicles))
               AND (route_id IS NULL OR route_id IN (SELECT route_id FROM routes)) AS sound
    FROM feed WHERE change_kind = 'shipment_assign'
    UNION ALL BY NAME
    SELECT 'warehouse_inventory' AS table_name, inventory_id AS row_id, removed_at, slot_label,
           changed_at, change_id, length(coalesce(slot_label, '')) <= 50 AS sound
    FROM feed WHERE change_kind = 'inventory_update'
), states AS (
    SELECT *, count(*) FILTER (sound) OVER same_row AS applied,
           count(change_id) OVER same_row AS tried, max(version) OVER same_row AS first_version
    FROM (FROM stored UNION ALL BY NAME FROM edits)
    WINDOW same_row AS (PARTITION BY table_name, row_id)
)
SELECT table_name, row_id, capacity_m3, is_active, role, assigned_driver, is_available, distance_km,
       estimated_hours, vehicle_id, route_id, removed_at, slot_label,
       coalesce(changed_at, updated_at) AS updated_at, (first_version + applied)::INT AS version,
       applied, tried - applied AS refused
FROM states WHERE first_version IS NOT NULL AND (sound OR change_id IS NULL)
QUALIFY row_number() OVER (
    PARTITION BY table_name, row_id ORDER BY changed_at DESC NULLS LAST, change_id DESC) = 1
