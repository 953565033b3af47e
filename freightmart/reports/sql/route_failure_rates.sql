WITH counts AS (
    SELECT route_key, name AS route_name, count(*) AS shipments,
           count(*) FILTER (status = 'cancelled') AS cancelled,
           count(*) FILTER (status = 'returned') AS returned
    FROM ${loaded_shipments} JOIN routes ON route_id = route_key GROUP BY ALL
), rates AS (
    SELECT route_key, route_name, shipments,
           round(10000 * cancelled // shipments * 0.01, 1)::DECIMAL(4, 1) AS cancel_rate_pct,
           round(10000 * returned // shipments * 0.01, 1)::DECIMAL(4, 1) AS return_rate_pct,
           round(10000 * (cancelled + returned) // shipments * 0.01, 1)::DECIMAL(4, 1)
               AS failure_rate_pct
    FROM counts
)
SELECT (row_number() OVER (ORDER BY failure_rate_pct DESC, shipments DESC, route_key))::INT
           AS position, *
FROM rates ORDER BY position
