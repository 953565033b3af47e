SELECT grain, date_trunc(grain, delivered_at)::DATE AS period_start,
       count(*) FILTER ((days_in_transit - 1) * 24 < estimated_hours) AS on_time,
       count(*) FILTER ((days_in_transit - 1) * 24 >= estimated_hours) AS late,
       count(*) FILTER (estimated_hours IS NULL) AS unknown
FROM ${loaded_shipments} LEFT JOIN routes ON route_id = route_key,
     unnest(['month', 'quarter', 'year']) AS grains (grain)
WHERE delivered_date_key IS NOT NULL GROUP BY ALL
