-- Leads with rep name (else Unassigned) and source name (else Unknown) (DuckDB).
SELECT l.*, COALESCE(r.name, 'Unassigned') AS repName, COALESCE(s.name, 'Unknown') AS sourceName
FROM app_leads l LEFT JOIN reps r ON r.id = l.rep_id LEFT JOIN lead_sources s ON s.id = l.leadSource_id
