SELECT employee_id, concat(first_name, ' ', last_name) AS full_name, role,
       count(*) AS total_events, count(DISTINCT shipment_id) AS distinct_shipments,
       count(*) FILTER (event_type = 'delivered') AS deliveries_completed,
       count(*) FILTER (event_type = 'failed_attempt') AS failed_attempts,
       min(occurred_at::DATE) AS first_event_date, max(occurred_at::DATE) AS last_event_date
FROM (SELECT DISTINCT * FROM delivery_events) JOIN employees USING (employee_id)
GROUP BY ALL ORDER BY total_events DESC, employee_id LIMIT 20
