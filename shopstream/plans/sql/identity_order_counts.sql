WITH osplit AS (
    SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM order_lines
), orders AS (
    SELECT line_id, f[1] AS order_number, f[2] AS cosmos_customerid, f[3] AS storeid, f[4] AS purchase_channel,
           f[5] AS header_purchase_date, f[6] AS order_date, f[7] AS total_net_amount, f[8] AS total_gross_amount,
           f[9] AS total_gross_units, f[10] AS total_returned_units, f[11] AS total_discount_amount,
           f[12] AS total_return_sales, f[13] AS dt
    FROM osplit WHERE len(f) = 13
), isplit AS (
    SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM identity_lines
), identities AS (
    SELECT line_id, f[1] AS cosmos_customerid, f[2] AS alternateid, f[3] AS alternateid_type,
           f[4] AS customer_sourceid, f[5] AS channel_name, f[6] AS dt
    FROM isplit WHERE len(f) = 6
)
SELECT line_id, cosmos_customerid, alternateid AS atg_id, channel_name,
       (SELECT count(*) FROM orders o WHERE o.cosmos_customerid = i.cosmos_customerid) AS orders
FROM identities i WHERE alternateid_type = 'atg_id_1'
