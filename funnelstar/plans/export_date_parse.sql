-- uses: _export_typed
-- The four export date columns parsed (DuckDB).
SELECT lead_id_legacy, CreatedDate, ConsultDate, WonDate, LastUpdated FROM _export_typed
