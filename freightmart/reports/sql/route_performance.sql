WITH totals AS (
    SELECT r.route_id, name AS route_name, origin_city, dest_city, distance_km,
           count(shipment_id) AS total_shipments,
           count(*) FILTER (status = 'delivered') AS delivered,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           count(*) FILTER (status = 'returned') AS returned,
           sum(epoch_us(delivered_at) - epoch_us(scheduled_date::TIMESTAMP)) AS microseconds,
           count(delivered_at)::HUGEINT AS measured
    FROM routes r LEFT JOIN shipments USING (route_id) GROUP BY ALL
)
SELECT * EXCLUDE (microseconds, measured),
       round(10000 * delivered // nullif(total_shipments, 0) * 0.01, 1)::DECIMAL(4, 1)
           AS delivery_rate_pct,
       round(100 * microseconds // nullif(measured * 86400000000, 0) * 0.01, 1)::DECIMAL(12, 1)
           AS avg_days_in_transit
FROM totals ORDER BY total_shipments DESC, route_id
