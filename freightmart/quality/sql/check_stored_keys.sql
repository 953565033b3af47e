SELECT table_name, row_id, key_name,
       count(*) OVER (PARTITION BY table_name, key_name, value) AS rows_sharing
FROM ${stored_keys} QUALIFY rows_sharing > 1
