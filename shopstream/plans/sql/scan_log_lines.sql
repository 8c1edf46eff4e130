SELECT file_name, count(*) AS lines, count(*) FILTER (WHERE line = '') AS empty_lines,
       CAST(sum(length(line)) AS BIGINT) AS chars
FROM weblog_lines GROUP BY file_name
