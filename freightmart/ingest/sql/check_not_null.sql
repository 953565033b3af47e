SELECT line_id, folder, table_name, column_name FROM ${line_cells} WHERE required AND raw IS NULL
