-- uses: silver_quarantine
-- Quarantined rows by first failing reason (DuckDB).
SELECT CASE WHEN CreatedDate IS NULL THEN 'null_created'
            WHEN Stage = 'unknown' THEN 'unknown_stage'
            WHEN CreatedDate > DATE '2027-01-01' THEN 'future_created'
            ELSE 'other' END AS reason,
       COUNT(*) AS n
FROM silver_quarantine GROUP BY 1
