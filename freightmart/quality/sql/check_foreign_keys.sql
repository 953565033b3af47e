WITH cells AS ${stored_cells}
SELECT table_name, row_id, column_name, value::BIGINT AS missing_id
FROM cells child
WHERE parent IS NOT NULL AND value IS NOT NULL
  AND NOT EXISTS (FROM cells WHERE table_name = child.parent AND position = 1
                               AND value = child.value)
