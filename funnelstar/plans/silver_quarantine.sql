-- uses: silver_stage
-- Staged rows with no created date, an unknown stage or a created date after 2027-01-01 (DuckDB).
SELECT * FROM silver_stage
WHERE CreatedDate IS NULL OR Stage = 'unknown' OR CreatedDate > DATE '2027-01-01'
