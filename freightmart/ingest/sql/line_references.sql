-- Every reference of a line: whether that id is stored, and each line of its folder that has it.
WITH cells AS ${line_cells},
stored AS (SELECT table_name, value FROM ${stored_cells} WHERE position = 1)
SELECT c.line_id, c.folder, c.table_name, c.parent, s.value IS NOT NULL AS is_stored,
       p.line_id AS parent_line_id
FROM cells c
LEFT JOIN stored s ON s.table_name = c.parent AND s.value = c.value
LEFT JOIN (FROM cells WHERE position = 1) p
    ON p.folder = c.folder AND p.table_name = c.parent AND p.value = c.value
WHERE c.parent IS NOT NULL AND c.value IS NOT NULL
