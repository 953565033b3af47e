SELECT shipment_id, count(*) AS item_count,
       round(sum(weight_kg::DECIMAL(28, 3) * quantity), 2)::DECIMAL(38, 2) AS total_weight_kg,
       round(sum(volume_m3::DECIMAL(28, 3) * quantity), 2)::DECIMAL(38, 2) AS total_volume_m3,
       sum(declared_value) AS total_value
FROM shipment_items GROUP BY ALL
