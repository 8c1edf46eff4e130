WITH osplit AS (
    SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM order_lines
), orders AS (
    SELECT line_id, f[1] AS order_number, f[2] AS cosmos_customerid, f[3] AS storeid, f[4] AS purchase_channel,
           f[5] AS header_purchase_date, f[6] AS order_date, f[7] AS total_net_amount, f[8] AS total_gross_amount,
           f[9] AS total_gross_units, f[10] AS total_returned_units, f[11] AS total_discount_amount,
           f[12] AS total_return_sales, f[13] AS dt
    FROM osplit WHERE len(f) = 13
), maxes AS (
    SELECT cosmos_customerid, max(header_purchase_date) AS max_date FROM orders GROUP BY cosmos_customerid
), latest AS (
    SELECT o.order_number, o.cosmos_customerid, o.header_purchase_date
    FROM orders o JOIN maxes m
      ON o.cosmos_customerid = m.cosmos_customerid AND o.header_purchase_date = m.max_date
)
SELECT * FROM latest
