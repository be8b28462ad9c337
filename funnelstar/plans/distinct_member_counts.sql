-- uses: _silver_clean
-- Distinct conformed members among clean leads (DuckDB).
SELECT 'distinct reps' AS k, COUNT(DISTINCT RepName) AS n FROM _silver_clean
UNION ALL SELECT 'distinct sources', COUNT(DISTINCT LeadSourceName) FROM _silver_clean
UNION ALL SELECT 'distinct projects', COUNT(DISTINCT ProjectType) FROM _silver_clean
