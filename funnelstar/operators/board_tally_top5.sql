-- uses: _named_leads
-- Top five sources and every rep by lead count (DuckDB).
WITH src AS (SELECT sourceName AS name, COUNT(*) AS leads FROM _named_leads GROUP BY 1),
rep AS (SELECT repName AS name, COUNT(*) AS leads FROM _named_leads GROUP BY 1)
SELECT * FROM (
  SELECT 'source' AS kind, name, leads,
         CAST(row_number() OVER (ORDER BY leads DESC, name COLLATE "C") AS INTEGER) AS rank FROM src) WHERE rank <= 5
UNION ALL
SELECT 'rep', name, leads, CAST(row_number() OVER (ORDER BY leads DESC, name COLLATE "C") AS INTEGER) FROM rep
