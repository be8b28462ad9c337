-- uses: _silver_clean
-- Lead source dimension: history members plus Unknown at key 0, keys in binary name order (DuckDB).
WITH members AS (SELECT DISTINCT LeadSourceName FROM _silver_clean UNION SELECT 'Unknown'),
channels AS (SELECT name, MIN(channel) AS channel FROM lead_sources GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY m.LeadSourceName <> 'Unknown', m.LeadSourceName COLLATE "C") - 1 AS INTEGER) AS LeadSourceKey,
       m.LeadSourceName,
       CASE WHEN m.LeadSourceName = 'Unknown' THEN 'unknown' ELSE COALESCE(c.channel, 'unknown') END AS Channel
FROM members m LEFT JOIN channels c ON c.name = m.LeadSourceName
