-- Quote acceptance and response time per rep and issue month (DuckDB, UTC).
SELECT COALESCE(r.name, 'Unknown') AS repName, strftime(q.issuedAt AT TIME ZONE 'UTC', '%Y-%m') AS month,
       COUNT(*) AS quotes,
       COUNT(*) FILTER (WHERE q.status IN ('accepted','rejected')) AS responded,
       CASE WHEN COUNT(*) FILTER (WHERE q.status IN ('accepted','rejected')) = 0 THEN NULL
            ELSE (COUNT(*) FILTER (WHERE q.status = 'accepted'))::DOUBLE / COUNT(*) FILTER (WHERE q.status IN ('accepted','rejected')) END AS acceptRate,
       AVG(epoch_us(q.respondedAt) - epoch_us(q.issuedAt)) / 3600000000.0 AS avgResponseHours,
       COUNT(*) FILTER (WHERE q.status IN ('draft','sent')) AS open
FROM quotes q JOIN app_leads l ON l.id = q.lead_id LEFT JOIN reps r ON r.id = l.rep_id
GROUP BY 1, 2
