-- uses: _silver_clean
-- Clean silver rows (DuckDB).
SELECT LeadId, CustomerName, Email, EstimatedValue, Stage, LeadSourceName, RepName, ProjectType, CreatedDate,
       ConsultDate, WonDate, LastUpdated, HasQuote, NormName
FROM _silver_clean
