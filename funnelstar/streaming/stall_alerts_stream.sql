-- uses: _first_mirrored
-- Stays of at least 15 days in an open stage, ended by the lead's next event or still open (DuckDB).
WITH timed AS (
  SELECT *, lead(enteredAt) OVER (PARTITION BY lead_id ORDER BY enteredAt,
           CASE stage WHEN 'new' THEN 1 WHEN 'consult' THEN 2 WHEN 'quote' THEN 3 WHEN 'won' THEN 4 WHEN 'lost' THEN 5 ELSE 0 END,
           id COLLATE "C") AS endedAt
  FROM _first_mirrored WHERE enteredAt IS NOT NULL)
SELECT id AS event_id, lead_id, stage, enteredAt AS since, enteredAt + INTERVAL 360 HOURS AS alertAt, endedAt
FROM timed
WHERE stage IN ('new', 'consult', 'quote')
  AND epoch_us(COALESCE(endedAt, TIMESTAMPTZ '2027-01-01 00:00:00+00')) - epoch_us(enteredAt) >= 15 * 86400000000
