WITH isplit AS (
    SELECT line_id, string_split(rtrim(line, chr(9)), chr(9)) AS f FROM identity_lines
), identities AS (
    SELECT line_id, f[1] AS cosmos_customerid, f[2] AS alternateid, f[3] AS alternateid_type,
           f[4] AS customer_sourceid, f[5] AS channel_name, f[6] AS dt
    FROM isplit WHERE len(f) = 6
), omni AS (
    SELECT cosmos_customerid, count(*) AS identities,
           max(CAST(channel_name = 'UNASSIGNED' AS INTEGER)) AS is_none,
           max(CAST(channel_name = 'SITE' AS INTEGER)) AS is_online,
           max(CAST(channel_name <> 'SITE' AND channel_name <> 'UNASSIGNED' AS INTEGER)) AS is_store
    FROM identities GROUP BY cosmos_customerid
)
SELECT cosmos_customerid, identities, is_none, is_online, is_store,
       CAST(is_online = 1 AND is_store = 1 AS INTEGER) AS is_omni
FROM omni
