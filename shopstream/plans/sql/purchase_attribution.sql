WITH split AS (
    SELECT line_id, file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT line_id, file_name, CAST(f[1] AS BIGINT) AS ms,
           f[2] AS referrer, f[3] AS action, f[5] AS visitor, f[6] AS page, f[7] AS product
    FROM split
    WHERE len(f) = 7
), touched AS (
    SELECT *, max(CASE WHEN referrer <> 'Internal' THEN {'ms': ms, 'line_id': line_id, 'referrer': referrer} END)
              OVER (PARTITION BY visitor ORDER BY ms, line_id ROWS UNBOUNDED PRECEDING) AS touch
    FROM activity
)
SELECT line_id, visitor, product, touch.referrer AS referrer, touch.line_id AS touch_line_id, ms - touch.ms AS touch_age_ms
FROM touched WHERE action = 'purchase'
