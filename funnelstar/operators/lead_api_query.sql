-- Leads not lost, of an austin rep, worth at least 5,000 (DuckDB).
SELECT l.id, l.customerName, l.estimatedValue, l.createdAt
FROM app_leads l JOIN reps r ON r.id = l.rep_id
WHERE l.stage <> 'lost' AND r.showroom = 'austin' AND l.estimatedValue >= 5000
