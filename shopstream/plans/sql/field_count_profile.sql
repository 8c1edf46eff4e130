WITH tagged AS (
    SELECT 'activity' AS source, line_id, file_name, line, 7 AS expected FROM weblog_lines
    UNION ALL SELECT 'order', line_id, file_name, line, 13 FROM order_lines
    UNION ALL SELECT 'identity', line_id, file_name, line, 6 FROM identity_lines
), counted AS (
    SELECT *, CAST(len(string_split(rtrim(line, chr(9)), chr(9))) AS INTEGER) AS n_fields FROM tagged
)
SELECT source, file_name, n_fields, count(*) AS lines, n_fields = any_value(expected) AS accepted
FROM counted GROUP BY source, file_name, n_fields
