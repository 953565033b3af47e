-- The value of every unique key of every stored row, as text.
SELECT table_name, row_id, column_name AS key_name, value FROM ${stored_cells}
WHERE position = 1 OR column_name IN ('email', 'plate_number')
UNION ALL
SELECT 'warehouse_inventory', inventory_id, 'warehouse_id,item_id', warehouse_id || ',' || item_id
FROM warehouse_inventory
