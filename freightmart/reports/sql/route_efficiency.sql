SELECT route_id AS route_key, name AS route_name, origin_city, dest_city, r.distance_km,
       estimated_hours, count(shipment_id) AS total_shipments,
       round(100 * sum(days_in_transit) // nullif(count(days_in_transit), 0) * 0.01, 1)
           ::DECIMAL(12, 1) AS avg_days_in_transit,
       round(sum(total_weight_kg))::DECIMAL(38, 0) AS total_weight_kg,
       sum(declared_value_total) AS total_declared_value_kzt,
       count(*) FILTER (status = 'delivered') AS delivered,
       count(*) FILTER (status = 'cancelled') AS cancelled,
       round(10000 * delivered // nullif(total_shipments, 0) * 0.01, 1)::DECIMAL(4, 1)
           AS delivery_rate_pct
FROM routes r LEFT JOIN ${loaded_shipments} s ON s.route_key = route_id
GROUP BY 1, 2, 3, 4, 5, 6 ORDER BY avg_days_in_transit DESC NULLS LAST, route_id
