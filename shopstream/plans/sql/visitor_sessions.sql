WITH split AS (
    SELECT line_id, file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT line_id, file_name, CAST(f[1] AS BIGINT) AS ms,
           f[2] AS referrer, f[3] AS action, f[5] AS visitor, f[6] AS page, f[7] AS product
    FROM split
    WHERE len(f) = 7
), gaps AS (
    SELECT *, CASE WHEN ms - lag(ms) OVER (PARTITION BY visitor ORDER BY ms, line_id) <= 1800000 THEN 0 ELSE 1 END AS begins
    FROM activity
), visits AS (
    SELECT *, sum(begins) OVER (PARTITION BY visitor ORDER BY ms, line_id ROWS UNBOUNDED PRECEDING) AS visit
    FROM gaps
)
SELECT visitor, min(ms) AS session_start, max(ms) AS session_end, count(*) AS lines,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count,
       first(referrer ORDER BY ms, line_id) AS entry_referrer, first(page ORDER BY ms, line_id) AS entry_page
FROM visits GROUP BY visitor, visit
