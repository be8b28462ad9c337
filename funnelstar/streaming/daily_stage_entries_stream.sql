-- uses: _first_mirrored
-- Entries per UTC day and stage, each id once, mirrored at most 7 days after entry (DuckDB).
SELECT CAST(enteredAt AT TIME ZONE 'UTC' AS DATE) AS day, stage, COUNT(*) AS entries
FROM _first_mirrored
WHERE epoch_us(mirroredAt) - epoch_us(enteredAt) <= 7 * 86400000000
GROUP BY 1, 2
