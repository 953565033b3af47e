-- The true numbers that the sketches estimate.
SELECT grain, date_trunc(grain, scheduled_date)::DATE AS period_start, count(*) AS shipments,
       count(DISTINCT client_id) AS active_clients, count(DISTINCT vehicle_id) AS active_vehicles
FROM shipments, unnest(['month', 'quarter', 'year']) AS grains (grain) GROUP BY ALL
