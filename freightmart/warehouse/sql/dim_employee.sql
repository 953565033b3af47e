SELECT employee_id AS employee_key, first_name || ' ' || last_name AS full_name,
       list_position(['driver', 'manager', 'dispatcher', 'warehouse_worker'], role)::BIGINT
           AS role_key,
       hired_at AS hired_date
FROM employees
WHERE role_key IS NOT NULL AND length(full_name) <= 200
