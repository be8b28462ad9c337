-- uses: _export_typed
-- Conformed members of each export row (DuckDB).
SELECT lead_id_legacy, Stage, LeadSourceName, RepName, ProjectType FROM _export_typed
