WITH requests AS (FROM change_feed WHERE change_kind = 'delete')
SELECT * FROM ${delete_cascade}
UNION SELECT table_name, row_id, true FROM ${delete_restrict} WHERE allowed
UNION SELECT 'employees', employee_id, true FROM employees SEMI JOIN requests USING (employee_id)
UNION SELECT 'vehicles', vehicle_id, true FROM vehicles SEMI JOIN requests USING (vehicle_id)
UNION SELECT 'routes', route_id, true FROM routes SEMI JOIN requests USING (route_id)
