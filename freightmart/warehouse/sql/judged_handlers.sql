-- Every pair of a shipment and a known employee, and the code of the first check that it fails.
SELECT shipment_id, employee_id AS employee_key, role_key, event_count,
       CASE WHEN shipment_id NOT IN (SELECT shipment_id FROM ${loaded_shipments})
                 OR role NOT IN ('driver', 'manager', 'dispatcher', 'warehouse_worker')
                THEN 'P0001'
            WHEN role_key IS NULL THEN '23503'
       END AS error_code
FROM (
    SELECT shipment_id, employee_id, count(DISTINCT event_id)::INT AS event_count
    FROM delivery_events GROUP BY ALL
)
JOIN employees USING (employee_id)
LEFT JOIN ${dim_employee} d ON d.employee_key = employee_id
