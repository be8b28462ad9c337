-- Latest mirrored version per event id (DuckDB).
SELECT id, lead_id, stage, enteredAt, note, mirroredAt FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY mirroredAt DESC) AS rn FROM stage_events) WHERE rn = 1
