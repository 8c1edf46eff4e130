WITH isplit AS (
    SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM identity_lines
), identities AS (
    SELECT line_id, f[1] AS cosmos_customerid, f[2] AS alternateid, f[3] AS alternateid_type,
           f[4] AS customer_sourceid, f[5] AS channel_name, f[6] AS dt
    FROM isplit WHERE len(f) = 6
)
SELECT line_id, cosmos_customerid, alternateid AS atg_id, channel_name,
       CAST(channel_name = 'UNASSIGNED' AS INTEGER) AS is_none,
       CAST(channel_name = 'SITE' AS INTEGER) AS is_online,
       CAST(channel_name <> 'SITE' AND channel_name <> 'UNASSIGNED' AS INTEGER) AS is_store
FROM identities
