SELECT line_id, folder, v[1]::BIGINT AS shipment_id, v[2]::BIGINT AS client_id,
       v[3]::BIGINT AS vehicle_id, v[4]::BIGINT AS route_id, v[5]::BIGINT AS origin_warehouse,
       v[6]::BIGINT AS dest_warehouse, v[7] AS status, v[8]::DECIMAL(10, 2) AS total_weight_kg,
       v[9]::DECIMAL(10, 2) AS total_volume_m3, v[10]::DATE AS scheduled_date,
       v[11]::TIMESTAMP AS delivered_at, v[12] AS notes, v[13]::TIMESTAMP AS created_at,
       v[14]::TIMESTAMP AS updated_at, v[15]::INT AS version
FROM ${typed_lines} WHERE table_name = 'shipments'
