-- Every field of a well-formed line: its unquoted `raw` text, and its typed `value` as text.
WITH unquoted AS (
    SELECT line_id, folder, columns.*,
           if(starts_with(fields[position], '"'), replace(fields[position][2:-2], '""', '"'),
              nullif(fields[position], '')) AS raw,
           regexp_replace(raw, '^ +| +\z', '', 'g') AS bare
    FROM ${split_lines} JOIN ${declared_columns} columns USING (table_name)
    WHERE fields IS NOT NULL
)
SELECT * EXCLUDE (bare), CASE
    WHEN type LIKE 'str%' THEN raw
    WHEN type = 'boolean' AND lower(bare) IN ('true', 't', 'yes', 'y', 'on', '1') THEN 'true'
    WHEN type = 'boolean' AND lower(bare) IN ('false', 'f', 'no', 'n', 'off', '0') THEN 'false'
    WHEN type LIKE 'dec%' AND regexp_full_match(bare, '[+-]?\d+(\.\d+)?') THEN CASE type
        WHEN 'dec(6,2)' THEN try_cast(bare AS DECIMAL(6, 2))::VARCHAR
        WHEN 'dec(10,2)' THEN try_cast(bare AS DECIMAL(10, 2))::VARCHAR
        WHEN 'dec(10,3)' THEN try_cast(bare AS DECIMAL(10, 3))::VARCHAR
        WHEN 'dec(12,2)' THEN try_cast(bare AS DECIMAL(12, 2))::VARCHAR END
    WHEN regexp_full_match(bare, '[+-]?\d+') THEN CASE type
        WHEN 'id' THEN try_cast(bare AS BIGINT)::VARCHAR
        WHEN 'int' THEN try_cast(bare AS INT)::VARCHAR
        WHEN 'smallint' THEN try_cast(bare AS SMALLINT)::VARCHAR END
    WHEN bare LIKE '0000%' THEN NULL
    WHEN type = 'date' AND regexp_full_match(bare, '\d{4}-\d\d-\d\d')
        THEN try_cast(bare AS DATE)::VARCHAR
    WHEN type = 'ts' AND regexp_full_match(
            bare, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN try_cast(bare AS TIMESTAMP)::VARCHAR
    END AS value
FROM unquoted
