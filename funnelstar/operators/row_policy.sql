-- Leads of the rep owning the most leads (ties: smallest email) (DuckDB).
WITH per AS (SELECT r.email, COUNT(*) AS n FROM app_leads l JOIN reps r ON r.id = l.rep_id GROUP BY r.email),
caller AS (SELECT email FROM per ORDER BY n DESC, email COLLATE "C" LIMIT 1)
SELECT l.id, l.customerName, l.stage, l.rep_id, l.createdAt
FROM app_leads l WHERE l.rep_id IN (SELECT r.id FROM reps r JOIN caller c ON c.email = r.email)
