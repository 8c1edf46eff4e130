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
), steps AS (
    SELECT visitor, visit, ms, line_id, page
    FROM (SELECT *, lag(page) OVER (PARTITION BY visitor, visit ORDER BY ms, line_id) AS before FROM visits)
    WHERE before IS DISTINCT FROM page
), paths AS (
    SELECT visitor, visit, lag(page, 2) OVER w AS page_1, lag(page) OVER w AS page_2, page AS page_3, {'ms': ms, 'line_id': line_id} AS place
    FROM steps WINDOW w AS (PARTITION BY visitor, visit ORDER BY ms, line_id)
), found AS (
    SELECT visitor, visit, page_1, page_2, page_3, min(place) AS reached FROM paths WHERE page_1 IS NOT NULL GROUP BY ALL
), purchases AS (
    SELECT visitor, visit, max({'ms': ms, 'line_id': line_id}) AS last_purchase FROM visits WHERE action = 'purchase' GROUP BY ALL
)
SELECT page_1, page_2, page_3, count(*) AS visits, count(*) FILTER (WHERE last_purchase >= reached) AS buying_visits,
       count(*) FILTER (WHERE last_purchase >= reached) / count(*) AS conversion
FROM found LEFT JOIN purchases USING (visitor, visit) GROUP BY page_1, page_2, page_3
