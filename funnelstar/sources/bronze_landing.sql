-- The export verbatim, every column text (DuckDB).
SELECT * FROM lead_export
