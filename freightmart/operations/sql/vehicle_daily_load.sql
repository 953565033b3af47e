SELECT loads.*,
       round((weight_kg * 1000000)::HUGEINT
             // if(capacity_kg > 0, capacity_kg * 100, NULL)::HUGEINT * 0.01, 1)::DECIMAL(38, 1)
           AS load_pct,
       coalesce(weight_kg > capacity_kg OR volume_m3 > capacity_m3, false) AS overloaded
FROM (
    SELECT vehicle_id, scheduled_date, count(*) AS shipments, sum(total_weight_kg) AS weight_kg,
           sum(total_volume_m3) AS volume_m3
    FROM shipments WHERE status != 'cancelled' GROUP BY ALL
) loads
JOIN vehicles USING (vehicle_id)
