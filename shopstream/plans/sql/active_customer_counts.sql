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
), parsed AS (
    SELECT *, CASE WHEN regexp_full_match(header_purchase_date,
                   '\s*[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}(?:[ T][0-9]{2}:[0-9]{2}(?::[0-9]{2})?)?\s*')
              THEN try_strptime(
                   replace(trim(header_purchase_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), 'T', ' ')
                   || CASE WHEN regexp_full_match(trim(header_purchase_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '[0-9-]+') THEN ' 00:00:00'
                           WHEN regexp_full_match(trim(header_purchase_date, ' ' || chr(9) || chr(10) || chr(13) || chr(12)), '.*[ T][0-9]{2}:[0-9]{2}') THEN ':00'
                           ELSE '' END,
                   '%Y-%m-%d %H:%M:%S') END AS pt,
           TIMESTAMP '2024-06-01 00:00:00' AS a
    FROM latest
), aged AS (
    SELECT *,
           CASE WHEN pt IS NULL THEN NULL
                WHEN day(a) = day(pt) OR (day(a) = day(last_day(a)) AND day(pt) = day(last_day(pt)))
                    THEN CAST((year(a) * 12 + month(a)) - (year(pt) * 12 + month(pt)) AS DOUBLE)
                ELSE round((year(a) * 12 + month(a)) - (year(pt) * 12 + month(pt))
                           + ((day(a) - day(pt)) * 86400
                              + (epoch(a) - epoch(date_trunc('day', a)))
                              - (epoch(pt) - epoch(date_trunc('day', pt)))) / (31.0 * 86400), 8) END AS age
    FROM parsed
), flagged AS (
    SELECT cosmos_customerid, CAST(coalesce(age < 36, false) AS INTEGER) AS is_36_months,
       CAST(coalesce(age < 24, false) AS INTEGER) AS is_24_months,
       CAST(coalesce(age < 12, false) AS INTEGER) AS is_12_months FROM aged
), per AS (
    SELECT cosmos_customerid, max(is_36_months) AS a36, max(is_24_months) AS a24, max(is_12_months) AS a12
    FROM flagged GROUP BY cosmos_customerid
)
SELECT count(*) AS customers, CAST(sum(a36) AS BIGINT) AS active_36, CAST(sum(a24) AS BIGINT) AS active_24,
       CAST(sum(a12) AS BIGINT) AS active_12
FROM per
