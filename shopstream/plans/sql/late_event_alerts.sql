WITH split AS (
    SELECT line_id, file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT line_id, file_name, CAST(f[1] AS BIGINT) AS ms,
           f[2] AS referrer, f[3] AS action, f[5] AS visitor, f[6] AS page, f[7] AS product
    FROM split
    WHERE len(f) = 7
), seen AS (
    SELECT line_id, file_name, ms, max(ms) OVER (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM activity
)
SELECT line_id, file_name, ms AS timestamp_ms, newest - ms AS lateness_ms FROM seen WHERE newest - ms > 3600000
