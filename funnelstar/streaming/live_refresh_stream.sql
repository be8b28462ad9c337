-- uses: current_stage_from_events
-- Live leads per current stage (by events, else their own stage), five rows (DuckDB).
WITH codes(stage) AS (VALUES ('new'), ('consult'), ('quote'), ('won'), ('lost')),
cur AS (
  SELECT COALESCE(c.stage, l.stage) AS stage FROM app_leads l LEFT JOIN current_stage_from_events c ON c.lead_id = l.id),
n AS (SELECT stage, COUNT(*) AS k FROM cur GROUP BY stage)
SELECT codes.stage, COALESCE(n.k, 0) AS leads FROM codes LEFT JOIN n USING (stage)
