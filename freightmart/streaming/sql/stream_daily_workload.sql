SELECT occurred_at::DATE AS event_date, role, count(*) AS total_events,
       count(*) FILTER (event_type = 'delivered') AS deliveries_completed,
       count(*) FILTER (event_type = 'failed_attempt') AS failed_attempts
FROM (SELECT DISTINCT * FROM delivery_events) JOIN employees USING (employee_id) GROUP BY ALL
