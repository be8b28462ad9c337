-- Live leads per stage and table row counts (DuckDB).
SELECT 'stage' AS scope, stage AS name, COUNT(*) AS n, CAST(SUM(estimatedValue) AS DECIMAL(28,2)) AS value
FROM app_leads GROUP BY stage
UNION ALL SELECT 'table', 'reps', COUNT(*), NULL FROM reps
UNION ALL SELECT 'table', 'lead_sources', COUNT(*), NULL FROM lead_sources
UNION ALL SELECT 'table', 'app_leads', COUNT(*), NULL FROM app_leads
UNION ALL SELECT 'table', 'quotes', COUNT(*), NULL FROM quotes
UNION ALL SELECT 'table', 'stage_events', COUNT(*), NULL FROM stage_events
