-- uses: silver_stage
-- Staged rows that pass the quarantine checks (DuckDB).
SELECT * FROM silver_stage
WHERE NOT (CreatedDate IS NULL OR Stage = 'unknown' OR CreatedDate > DATE '2027-01-01')
