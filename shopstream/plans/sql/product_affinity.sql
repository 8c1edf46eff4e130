WITH split AS (
    SELECT line_id, file_name, string_split(rtrim(line, chr(9)), chr(9)) AS f
    FROM weblog_lines
), activity AS (
    SELECT line_id, file_name, CAST(f[1] AS BIGINT) AS ms,
           f[2] AS referrer, f[3] AS action, f[5] AS visitor, f[6] AS page, f[7] AS product
    FROM split
    WHERE len(f) = 7
), seen AS (
    SELECT DISTINCT visitor, product FROM activity
), sizes AS (
    SELECT product, count(*) AS n FROM seen GROUP BY product
), pairs AS (
    SELECT a.product, b.product AS other_product, count(*) AS shared_visitors
    FROM seen a JOIN seen b ON a.visitor = b.visitor AND a.product <> b.product
    GROUP BY ALL
), compared AS (
    SELECT p.*, shared_visitors / (x.n + y.n - shared_visitors) AS similarity
    FROM pairs p JOIN sizes x ON p.product = x.product JOIN sizes y ON other_product = y.product
)
SELECT *, rank() OVER (PARTITION BY product ORDER BY similarity DESC) AS rank FROM compared QUALIFY rank <= 10
