-- Active reps plus, per name not yet among them, the rep row with the smallest id (DuckDB).
WITH existing AS (SELECT name, id FROM reps WHERE active),
candidates AS (SELECT name, min(id COLLATE "C") AS id FROM reps GROUP BY name)
SELECT name, id FROM existing
UNION ALL
SELECT c.name, c.id FROM candidates c WHERE c.name IS NOT NULL AND c.name NOT IN (SELECT name FROM existing WHERE name IS NOT NULL)
