SELECT if(grouping(type) = 1, 'route', 'vehicle_type') AS grouped_by, route_key,
       type AS vehicle_type, count(*) AS shipments, count(days_in_transit) AS measured,
       round(100 * sum(days_in_transit) // nullif(count(days_in_transit), 0) * 0.01, 1)
           ::DECIMAL(12, 1) AS avg_days_in_transit
FROM ${loaded_shipments} LEFT JOIN vehicles ON vehicle_id = vehicle_key
GROUP BY GROUPING SETS (route_key, type)
