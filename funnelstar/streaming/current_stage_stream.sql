-- uses: current_stage_from_events
-- The stream's final table equals the batch current stage per lead (DuckDB).
SELECT * FROM current_stage_from_events
