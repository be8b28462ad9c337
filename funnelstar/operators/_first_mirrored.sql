-- One row per event id: the first mirrored version, ties by the remaining content (DuckDB).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY mirroredAt, lead_id COLLATE "C", stage COLLATE "C", enteredAt,
                                                     note COLLATE "C") AS rn
  FROM stage_events) WHERE rn = 1
