WITH split AS (
    SELECT line_id, file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT line_id, file_name,
           CAST(f[1] AS BIGINT) - CAST(f[1] AS BIGINT) % 3600000 AS timestamp_hour, CAST(f[1] AS BIGINT) AS ms,
           f[2] AS referrer, f[3] AS action, f[4] AS "prevPage", f[5] AS visitor, f[6] AS page, f[7] AS product
    FROM split
    WHERE len(f) = 7
)
, cart AS (
    SELECT *, row_number() OVER (PARTITION BY visitor, product ORDER BY ms DESC, line_id DESC) AS latest
    FROM activity WHERE action IN ('add_to_cart', 'remove_from_cart', 'purchase')
)
SELECT visitor, product, max(ms) FILTER (WHERE latest = 1) AS added_ms,
       count(*) FILTER (WHERE action = 'add_to_cart') AS add_to_cart_count
FROM cart GROUP BY visitor, product
HAVING bool_or(latest = 1 AND action = 'add_to_cart')
