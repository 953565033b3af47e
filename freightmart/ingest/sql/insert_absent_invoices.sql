WITH candidates AS MATERIALIZED (
    FROM ${typed_lines}
    ANTI JOIN ${check_types} USING (line_id)
    ANTI JOIN ${check_not_null} USING (line_id)
    WHERE table_name = 'invoices'
)
SELECT *, NULL::BIGINT AS source_line_id FROM invoices
UNION ALL
SELECT v[1]::BIGINT, v[2]::BIGINT, v[3]::BIGINT, v[4]::DECIMAL(12, 2), v[5], v[6]::DATE,
       v[7]::DATE, v[8]::DATE, v[9], v[10]::TIMESTAMP, v[11]::INT, line_id
FROM candidates
WHERE v[1] NOT IN (SELECT invoice_id::VARCHAR FROM invoices)
QUALIFY line_id = min(line_id) OVER (PARTITION BY v[1])
