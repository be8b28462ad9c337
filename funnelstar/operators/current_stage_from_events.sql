-- uses: _first_mirrored
-- Current stage per lead: latest event, ties by funnel order then id; each id once (DuckDB).
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY lead_id ORDER BY enteredAt DESC,
           CASE stage WHEN 'new' THEN 1 WHEN 'consult' THEN 2 WHEN 'quote' THEN 3 WHEN 'won' THEN 4 WHEN 'lost' THEN 5 ELSE 0 END DESC,
           id COLLATE "C" DESC) AS rn,
         COUNT(*) OVER (PARTITION BY lead_id) AS events
  FROM _first_mirrored)
SELECT lead_id, stage, enteredAt AS lastEnteredAt, events FROM ranked WHERE rn = 1
