WITH split AS (
    SELECT line_id, file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT line_id, file_name,
           CAST(f[1] AS BIGINT) - CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour,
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
)
SELECT referrer, event_date, count(*) AS lines,
       count(*) FILTER (WHERE action = 'purchase') AS purchase_count,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count,
       count(*) FILTER (WHERE action = 'page_view') AS page_view_count
FROM dated GROUP BY referrer, event_date
