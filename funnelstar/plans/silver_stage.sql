-- uses: _export_typed
-- Every export row typed, parsed and conformed (DuckDB).
SELECT LeadId, CustomerName, NormName, Email, EstimatedValue, Stage, LeadSourceName, RepName, ProjectType,
       CreatedDate, ConsultDate, WonDate, LastUpdated, HasQuote
FROM _export_typed
