-- uses: _silver_valid
-- One row per logical lead, most complete first; remaining ties broken by every column (DuckDB).
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (
    PARTITION BY NormName, ProjectType, CreatedDate
    ORDER BY (EstimatedValue IS NULL), (Email IS NULL), LeadId COLLATE "C", CustomerName COLLATE "C" NULLS FIRST,
             Email COLLATE "C" NULLS FIRST, EstimatedValue NULLS FIRST, Stage COLLATE "C" NULLS FIRST,
             LeadSourceName COLLATE "C" NULLS FIRST, RepName COLLATE "C" NULLS FIRST, ConsultDate NULLS FIRST,
             WonDate NULLS FIRST, LastUpdated NULLS FIRST, HasQuote NULLS FIRST) AS rn
  FROM _silver_valid) WHERE rn = 1
