SELECT shipment_id, last(event_type ORDER BY occurred_at, event_id) AS last_event_type,
       max(occurred_at) AS last_event_at,
       last(location ORDER BY occurred_at, event_id) FILTER (location IS NOT NULL) AS last_location,
       min(occurred_at) AS first_event_at, count(*) AS events,
       count(*) FILTER (event_type = 'failed_attempt') AS failed_attempts
FROM (SELECT DISTINCT * FROM delivery_events) GROUP BY ALL
