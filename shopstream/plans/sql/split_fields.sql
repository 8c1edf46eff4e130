SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS fields,
       CAST(len(string_split(rtrim(line, chr(9)), chr(9))) AS INTEGER) AS n_fields
FROM weblog_lines
