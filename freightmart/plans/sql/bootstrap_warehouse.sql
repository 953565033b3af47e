-- The tables as loaded from the folder take the place of the stored ones in the build.
WITH loads AS MATERIALIZED (FROM ${load_verdicts} WHERE folder = 'branch_north'),
lines AS MATERIALIZED (FROM ${typed_lines} JOIN loads USING (folder, table_name) WHERE loaded),
client_accounts AS (
    SELECT v[1]::BIGINT AS client_id, v[2] AS company_name, v[3] AS contact_name, v[4] AS email,
           v[5] AS phone, v[6] AS address, v[7] AS city, v[8] AS country,
           v[9]::TIMESTAMP AS created_at
    FROM lines WHERE table_name = 'client_accounts'
), warehouses AS (
    SELECT v[1]::BIGINT AS warehouse_id, v[2] AS name, v[3] AS address, v[4] AS city,
           v[5] AS country, v[6]::DECIMAL(10, 2) AS capacity_m3, v[7]::BOOLEAN AS is_active
    FROM lines WHERE table_name = 'warehouses'
), employees AS (
    SELECT v[1]::BIGINT AS employee_id, v[2] AS first_name, v[3] AS last_name, v[4] AS role,
           v[5] AS email, v[6] AS phone, v[7]::DATE AS hired_at, v[8]::BOOLEAN AS is_active
    FROM lines WHERE table_name = 'employees'
), vehicles AS (
    SELECT v[1]::BIGINT AS vehicle_id, v[2] AS plate_number, v[3] AS model, v[4] AS type,
           v[5]::DECIMAL(10, 2) AS capacity_kg, v[6]::DECIMAL(10, 2) AS capacity_m3,
           v[7]::SMALLINT AS year, v[8]::BOOLEAN AS is_available, v[9]::BIGINT AS assigned_driver
    FROM lines WHERE table_name = 'vehicles'
), routes AS (
    SELECT v[1]::BIGINT AS route_id, v[2] AS name, v[3] AS origin_city, v[4] AS dest_city,
           v[5]::DECIMAL(10, 2) AS distance_km, v[6]::DECIMAL(6, 2) AS estimated_hours
    FROM lines WHERE table_name = 'routes'
), shipments AS (
    SELECT v[1]::BIGINT AS shipment_id, v[2]::BIGINT AS client_id, v[3]::BIGINT AS vehicle_id,
           v[4]::BIGINT AS route_id, v[5]::BIGINT AS origin_warehouse,
           v[6]::BIGINT AS dest_warehouse, v[7] AS status,
           v[8]::DECIMAL(10, 2) AS total_weight_kg, v[9]::DECIMAL(10, 2) AS total_volume_m3,
           v[10]::DATE AS scheduled_date, v[11]::TIMESTAMP AS delivered_at, v[12] AS notes,
           v[13]::TIMESTAMP AS created_at
    FROM lines WHERE table_name = 'shipments'
), shipment_items AS (
    SELECT v[1]::BIGINT AS item_id, v[2]::BIGINT AS shipment_id, v[3] AS description,
           v[4]::INT AS quantity, v[5]::DECIMAL(10, 3) AS weight_kg,
           v[6]::DECIMAL(10, 3) AS volume_m3, v[7]::BOOLEAN AS is_fragile,
           v[8]::BOOLEAN AS is_hazardous, v[9]::DECIMAL(12, 2) AS declared_value
    FROM lines WHERE table_name = 'shipment_items'
), delivery_events AS (
    SELECT v[1]::BIGINT AS event_id, v[2]::BIGINT AS shipment_id, v[3]::BIGINT AS employee_id,
           v[4] AS event_type, v[5] AS location, v[6] AS notes, v[7]::TIMESTAMP AS occurred_at
    FROM lines WHERE table_name = 'delivery_events'
), invoices AS (
    SELECT v[1]::BIGINT AS invoice_id, v[2]::BIGINT AS shipment_id, v[3]::BIGINT AS client_id,
           v[4]::DECIMAL(12, 2) AS amount, v[5] AS currency, v[6]::DATE AS issued_at,
           v[7]::DATE AS due_at, v[8]::DATE AS paid_at, v[9] AS status
    FROM lines WHERE table_name = 'invoices'
)
SELECT 'load' AS stage, table_name, coalesce(rows_loaded, 0) AS row_count,
       (loaded IS NOT true)::BIGINT AS errors
FROM (SELECT DISTINCT table_name FROM ${declared_columns}) LEFT JOIN loads USING (table_name)
UNION ALL
VALUES ('lookup', 'dim_vehicle_type', 4, 0), ('lookup', 'dim_employee_role', 4, 0),
       ('lookup', 'dim_status', 9, 0), ('lookup', 'dim_date', 4018, 0)
UNION ALL
SELECT 'build', replace(target_table, 'dwh.', ''), rows_inserted, errors_logged
FROM ${build_warehouse}
