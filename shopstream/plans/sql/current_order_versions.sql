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
)
SELECT order_number, cosmos_customerid, storeid, purchase_channel, header_purchase_date, order_date, total_net_amount, total_gross_amount, total_gross_units, total_returned_units, total_discount_amount, total_return_sales, dt, source FROM ranked WHERE rn = 1
