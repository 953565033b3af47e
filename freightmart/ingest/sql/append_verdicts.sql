-- How each folder's tables fare when appended to the stored ones, without the messages.
WITH RECURSIVE tables AS MATERIALIZED (
    SELECT folder, table_name, count(line_id) AS lines, count(*) FILTER (line_no != 1) AS data_lines
    FROM (SELECT DISTINCT folder FROM csv_lines)
    JOIN (SELECT DISTINCT table_name FROM ${declared_columns}) ON true
    LEFT JOIN csv_lines USING (folder, table_name)
    GROUP BY ALL
), needs AS MATERIALIZED (FROM ${line_references} WHERE NOT is_stored),
failed AS (
    (SELECT folder, table_name FROM tables WHERE lines = 0
     UNION ALL SELECT folder, table_name FROM ${line_faults} WHERE fault IS NOT NULL
     UNION ALL SELECT folder, table_name FROM ${check_unique}
     UNION ALL SELECT folder, table_name FROM needs WHERE parent_line_id IS NULL)
    UNION
    SELECT n.folder, n.table_name
    FROM needs n JOIN failed f ON f.folder = n.folder AND f.table_name = n.parent
)
SELECT folder, table_name, failed.folder IS NULL AS loaded,
       if(loaded, data_lines + coalesce(stored_rows, 0), 0) AS rows_loaded,
       if(loaded, data_lines, 0) AS rows_added
FROM tables
LEFT JOIN failed USING (folder, table_name)
LEFT JOIN (SELECT table_name, count(*) AS stored_rows FROM ${stored_cells}
           WHERE position = 1 GROUP BY ALL) USING (table_name)
