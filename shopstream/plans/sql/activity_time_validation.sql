WITH s AS (
    SELECT line_id, file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM weblog_lines
)
SELECT line_id, file_name, f[1] AS time_field
FROM s
WHERE len(f) = 7 AND NOT (regexp_full_match(f[1], '[+-]?[0-9]+') AND try_cast(f[1] AS BIGINT) IS NOT NULL)
