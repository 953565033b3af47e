SELECT table_name, row_id, if(value IS NULL, 'missing', 'length') AS rule, column_name,
       value AS bad_value
FROM ${stored_cells}
WHERE length(value) > max_length OR (required AND value IS NULL)
