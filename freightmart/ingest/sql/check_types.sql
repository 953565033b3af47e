SELECT line_id, folder, table_name, '*' AS column_name, 'malformed' AS rule
FROM ${split_lines} WHERE fields IS NULL
UNION ALL
SELECT line_id, folder, table_name, column_name, if(value IS NULL, 'type', 'length')
FROM ${line_cells} WHERE length(raw) > max_length OR (raw IS NOT NULL AND value IS NULL)
