WITH osplit AS (
    SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM order_lines
), orders AS (
    SELECT line_id, f[1] AS order_number, f[2] AS cosmos_customerid, f[3] AS storeid, f[4] AS purchase_channel,
           f[5] AS header_purchase_date, f[6] AS order_date, f[7] AS total_net_amount, f[8] AS total_gross_amount,
           f[9] AS total_gross_units, f[10] AS total_returned_units, f[11] AS total_discount_amount,
           f[12] AS total_return_sales, f[13] AS dt
    FROM osplit WHERE len(f) = 13
), v AS (
    SELECT order_number, count(DISTINCT (order_number, cosmos_customerid, storeid, purchase_channel, header_purchase_date, order_date, total_net_amount, total_gross_amount, total_gross_units, total_returned_units, total_discount_amount, total_return_sales, dt)) AS versions, count(*) AS lines,
           min(dt) AS first_dt, max(dt) AS last_dt
    FROM orders GROUP BY order_number
)
SELECT * FROM v WHERE versions >= 2
