WITH split AS (
    SELECT line_id, file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT line_id, file_name,
           CAST(f[1] AS BIGINT) - CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
           f[2] AS referrer, f[3] AS action, f[4] AS "prevPage", f[5] AS visitor, f[6] AS page, f[7] AS product
    FROM split
    WHERE len(f) = 7
)
SELECT referrer, page, count(*) AS lines, count(DISTINCT visitor) AS visitors
FROM activity WHERE referrer <> 'Internal' GROUP BY referrer, page
