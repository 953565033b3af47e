-- Every data line of a known table with its raw fields, which are null if it is malformed.
SELECT line_id, folder, table_name,
       if(array_to_string(pieces, ',') = line_text AND len(pieces) = width, pieces, NULL) AS fields
FROM (SELECT *, regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS pieces
      FROM csv_lines WHERE line_no != 1)
JOIN (SELECT table_name, count(*) AS width FROM ${declared_columns} GROUP BY ALL) USING (table_name)
