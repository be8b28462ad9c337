-- Count, value and share per board column (DuckDB).
WITH codes(stage) AS (VALUES ('new'), ('consult'), ('quote'), ('won'), ('lost')),
per AS (SELECT stage, COUNT(*) AS n, SUM(COALESCE(estimatedValue, 0)) AS v FROM app_leads GROUP BY stage),
total AS (SELECT COUNT(*) AS n FROM app_leads)
SELECT c.stage, COALESCE(p.n, 0) AS leads, CAST(COALESCE(p.v, 0) AS DECIMAL(28,2)) AS value,
       CASE WHEN t.n = 0 THEN 0.0 ELSE COALESCE(p.n, 0)::DOUBLE / t.n END AS share
FROM codes c LEFT JOIN per p USING (stage), total t
