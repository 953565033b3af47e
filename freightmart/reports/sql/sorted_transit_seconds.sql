-- All transit times of each route, in which the estimated percentiles must lie.
SELECT route_id,
       list_sort(list(floor(epoch_us(delivered_at - scheduled_date::TIMESTAMP) / 1e6)::BIGINT))
           AS seconds
FROM shipments WHERE route_id IS NOT NULL AND delivered_at IS NOT NULL GROUP BY ALL
