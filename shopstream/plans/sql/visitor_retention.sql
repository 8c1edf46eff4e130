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
, seen AS (
    SELECT DISTINCT visitor, CAST(date_trunc('week', DATE '1970-01-01' + CAST(floor(timestamp_hour / 86400000) AS INTEGER)) AS DATE) AS week
    FROM activity
), firsts AS (
    SELECT visitor, min(week) AS first_week FROM seen GROUP BY visitor
), cohorts AS (
    SELECT first_week, count(*) AS cohort_size FROM firsts GROUP BY first_week
)
SELECT first_week, CAST((week - first_week) / 7 AS INTEGER) AS weeks_later, cohort_size, count(*) AS visitors,
       count(*) / cohort_size AS retention
FROM seen JOIN firsts USING (visitor) JOIN cohorts USING (first_week)
GROUP BY first_week, week, cohort_size
