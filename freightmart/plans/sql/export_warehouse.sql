SELECT position, table_name, row_count::BIGINT AS row_count
FROM (VALUES (1, 'dim_date', 4018), (2, 'dim_status', 9), (3, 'dim_vehicle_type', 4),
             (4, 'dim_employee_role', 4)) AS lookups (position, table_name, row_count)
UNION ALL
SELECT step + 4, replace(target_table, 'dwh.', ''), rows_inserted FROM ${build_warehouse}
