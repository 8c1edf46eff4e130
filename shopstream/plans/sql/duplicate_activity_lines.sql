SELECT line, count(*) AS copies, min(line_id) AS first_line_id, max(line_id) AS last_line_id
FROM weblog_lines WHERE line <> '' GROUP BY line HAVING count(*) >= 2
