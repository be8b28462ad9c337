-- First page of 25 leads in (createdAt desc, id) order (DuckDB).
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY createdAt DESC, id COLLATE "C") AS INTEGER) AS pos, id, customerName, stage,
         createdAt
  FROM app_leads) WHERE pos <= 25
