-- uses: _silver_clean
-- Rep dimension: history members plus Unknown at key 0, keys in binary name order (DuckDB).
WITH members AS (SELECT DISTINCT RepName FROM _silver_clean UNION SELECT 'Unknown'),
showrooms AS (SELECT name, MIN(showroom) AS showroom FROM reps GROUP BY name)
SELECT CAST(row_number() OVER (ORDER BY m.RepName <> 'Unknown', m.RepName COLLATE "C") - 1 AS INTEGER) AS RepKey,
       m.RepName,
       CASE WHEN m.RepName = 'Unknown' THEN 'unknown' ELSE COALESCE(s.showroom, 'unknown') END AS Showroom,
       1 AS IsActive, 'hist' AS SourceSystem
FROM members m LEFT JOIN showrooms s ON s.name = m.RepName
