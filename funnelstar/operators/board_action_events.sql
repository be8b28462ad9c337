-- uses: _board_fold
-- One stage event per effective board action (DuckDB).
SELECT action_id, lead_id, stage, requestedAt AS enteredAt FROM _board_fold
