SELECT vehicle_id AS vehicle_key, plate_number, model,
       list_position(['truck', 'van', 'motorcycle', 'trailer'], type)::BIGINT AS vehicle_type_key,
       capacity_kg, capacity_m3, year AS manufacture_year
FROM vehicles
WHERE vehicle_type_key IS NOT NULL
