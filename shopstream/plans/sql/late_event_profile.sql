WITH split AS (
    SELECT line_id, file_name, line, string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT line_id, file_name,
           CAST(f[1] AS BIGINT) - CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour, CAST(f[1] AS BIGINT) AS timestamp_ms, line,
           f[2] AS referrer, f[3] AS action, f[4] AS "prevPage", f[5] AS visitor, f[6] AS page, f[7] AS product
    FROM split
    WHERE len(f) = 7
), dated AS (
    SELECT *, DATE '1970-01-01' + CAST(floor(timestamp_hour / 86400000) AS INTEGER) AS event_date
    FROM activity
), shifted AS (
    SELECT *, CASE WHEN event_date = last_day(event_date)
                   THEN last_day(event_date + INTERVAL 1 MONTH)
                   ELSE CAST(event_date + INTERVAL 1 MONTH AS DATE) END AS bucket
    FROM dated
), seen AS (
    SELECT file_name, timestamp_ms AS t,
           max(timestamp_ms) OVER (PARTITION BY file_name ORDER BY line_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before
    FROM activity
)
SELECT file_name, count(*) AS lines,
       count(*) FILTER (WHERE before - t > 3600000) AS late_lines,
       coalesce(max(before - t) FILTER (WHERE before - t > 3600000), 0) AS max_lateness_ms
FROM seen GROUP BY file_name
