WITH RECURSIVE lines AS MATERIALIZED (
    SELECT * REPLACE (
        coalesce(fault, if(line_id IN (SELECT line_id FROM ${check_unique}), 'duplicate', NULL))
            AS fault)
    FROM ${line_faults}
), needs AS MATERIALIZED (FROM ${line_references} WHERE NOT is_stored),
set_aside AS (
    (SELECT line_id FROM lines WHERE fault IS NOT NULL
     UNION ALL SELECT line_id FROM needs WHERE parent_line_id IS NULL)
    UNION
    SELECT needs.line_id FROM needs JOIN set_aside ON set_aside.line_id = parent_line_id
)
SELECT line_id, folder, table_name,
       coalesce(fault, if(line_id IN (FROM set_aside), 'reference', 'loaded')) AS outcome
FROM lines
