SELECT table_name, count(*) FILTER (position = 1) AS row_count,
       count(position) - count(value) AS null_fields,
       coalesce(sum(length(value)) FILTER (type LIKE 'str%'), 0)::BIGINT AS text_chars
FROM (SELECT DISTINCT table_name FROM ${declared_columns})
LEFT JOIN ${stored_cells} USING (table_name)
GROUP BY ALL
