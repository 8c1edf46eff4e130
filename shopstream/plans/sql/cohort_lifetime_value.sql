WITH osplit AS (
    SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM order_lines
), orders AS (
    SELECT line_id, f[1] AS order_number, f[2] AS cosmos_customerid, f[3] AS storeid, f[4] AS purchase_channel,
           f[5] AS header_purchase_date, f[6] AS order_date, f[7] AS total_net_amount, f[8] AS total_gross_amount,
           f[9] AS total_gross_units, f[10] AS total_returned_units, f[11] AS total_discount_amount,
           f[12] AS total_return_sales, f[13] AS dt
    FROM osplit WHERE len(f) = 13
), versions AS (
    SELECT order_number, cosmos_customerid, storeid, purchase_channel, header_purchase_date, order_date, total_net_amount, total_gross_amount, total_gross_units, total_returned_units, total_discount_amount, total_return_sales, dt, CAST(NULL AS BIGINT) AS line_id, 'archive' AS source FROM order_archive
    UNION ALL
    SELECT order_number, cosmos_customerid, storeid, purchase_channel, header_purchase_date, order_date, total_net_amount, total_gross_amount, total_gross_units, total_returned_units, total_discount_amount, total_return_sales, dt, line_id, 'lines' FROM orders WHERE order_number <> 'order_number'
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY order_number
              ORDER BY dt DESC NULLS LAST, (source = 'lines') DESC, line_id DESC NULLS LAST,
                       header_purchase_date DESC NULLS LAST, order_date DESC NULLS LAST, cosmos_customerid DESC NULLS LAST, storeid DESC NULLS LAST, purchase_channel DESC NULLS LAST, total_net_amount DESC NULLS LAST, total_gross_amount DESC NULLS LAST, total_gross_units DESC NULLS LAST, total_returned_units DESC NULLS LAST, total_discount_amount DESC NULLS LAST, total_return_sales DESC NULLS LAST) AS rn
    FROM versions
), dated AS (
    SELECT *, CAST(CASE WHEN regexp_full_match(header_purchase_date, '\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?\s*')
                        THEN try_strptime(replace(trim(header_purchase_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), 'T', ' '), ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END AS DATE) AS purchase_date,
           coalesce(CASE WHEN regexp_full_match(total_net_amount, '[+-]?[0-9]{1,16}([.][0-9]{1,2})?') THEN CAST(total_net_amount AS DECIMAL(18, 2)) END, 0) AS net
    FROM ranked WHERE rn = 1
), bought AS (
    SELECT cosmos_customerid, date_trunc('month', purchase_date) AS month, net,
           min(date_trunc('month', purchase_date)) OVER (PARTITION BY cosmos_customerid) AS first_month
    FROM dated WHERE cosmos_customerid <> '' AND purchase_date <= DATE '2024-06-01'
), cohorts AS (
    SELECT first_month, count(DISTINCT cosmos_customerid) AS cohort_size,
           unnest(range(date_diff('month', first_month, DATE '2024-06-01') + 1)) AS months_later
    FROM bought GROUP BY first_month
), sums AS (
    SELECT first_month, date_diff('month', first_month, month) AS months_later, count(DISTINCT cosmos_customerid) AS buyers, sum(net) AS net_sales
    FROM bought GROUP BY ALL
)
SELECT first_month::DATE AS first_month, months_later, cohort_size, coalesce(buyers, 0) AS buyers, coalesce(net_sales, 0) AS net_sales,
       sum(coalesce(net_sales, 0)) OVER w AS lifetime_sales,
       CAST(sum(coalesce(net_sales, 0)) OVER w AS DOUBLE) / cohort_size AS sales_per_customer
FROM cohorts LEFT JOIN sums USING (first_month, months_later)
WINDOW w AS (PARTITION BY first_month ORDER BY months_later ROWS UNBOUNDED PRECEDING)
