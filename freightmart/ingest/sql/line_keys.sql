-- The value of every readable unique key of every line, and how many lines of its folder have it.
WITH cells AS ${line_cells},
keys AS (
    SELECT line_id, folder, table_name, column_name AS key_name, value FROM cells
    WHERE position = 1 OR column_name IN ('email', 'plate_number')
    UNION ALL
    SELECT line_id, folder, table_name, 'warehouse_id,item_id',
           max(value) FILTER (position = 2) || ',' || max(value) FILTER (position = 3)
    FROM cells WHERE table_name = 'warehouse_inventory' GROUP BY ALL
)
SELECT *, count(*) OVER (PARTITION BY folder, table_name, key_name, value) AS lines_sharing
FROM keys WHERE value IS NOT NULL
