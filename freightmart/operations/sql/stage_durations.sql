SELECT from_type, to_type, count(*) AS transitions,
       round(1000 * sum(seconds) // (3600 * count(*)) * 0.001, 2)::DECIMAL(12, 2) AS avg_hours,
       quantile_disc(seconds, 0.5) AS median_seconds, max(seconds) AS max_seconds
FROM (
    SELECT event_type AS from_type, lead(event_type) OVER trail AS to_type,
           (lead(epoch_us(occurred_at)) OVER trail - epoch_us(occurred_at)) // 1000000 AS seconds
    FROM (SELECT DISTINCT * FROM delivery_events)
    WINDOW trail AS (PARTITION BY shipment_id ORDER BY occurred_at, event_id)
)
WHERE to_type IS NOT NULL GROUP BY ALL
