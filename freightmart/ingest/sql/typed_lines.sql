-- Every well-formed line whose fields all convert, with its values as a list of text.
SELECT line_id, folder, table_name, list(value ORDER BY position) AS v
FROM ${line_cells} GROUP BY ALL HAVING count(raw) = count(value)
