-- First mirrored version of each event id (DuckDB).
SELECT id, lead_id, stage, enteredAt, mirroredAt FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY mirroredAt) AS rn FROM stage_events) WHERE rn = 1
