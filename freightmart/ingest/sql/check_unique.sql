SELECT line_id, folder, table_name, key_name, lines_sharing, taken IS NOT NULL AS stored
FROM ${line_keys}
LEFT JOIN (SELECT DISTINCT table_name, key_name, value, true AS taken FROM ${stored_keys})
    USING (table_name, key_name, value)
WHERE lines_sharing > 1 OR taken
