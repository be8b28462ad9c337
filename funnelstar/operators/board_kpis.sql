-- Board headline numbers over live leads, NULL value as 0 (DuckDB).
WITH a AS (
  SELECT COUNT(*) FILTER (WHERE stage IN ('new','consult','quote')) AS openLeads,
         COUNT(*) FILTER (WHERE stage = 'won') AS won, COUNT(*) FILTER (WHERE stage = 'lost') AS lost,
         COALESCE(SUM(COALESCE(estimatedValue, 0)) FILTER (WHERE stage IN ('new','consult','quote')), 0) AS pipe,
         COALESCE(SUM(COALESCE(estimatedValue, 0)) FILTER (WHERE stage = 'won'), 0) AS wonv
  FROM app_leads)
SELECT openLeads,
       CASE WHEN won + lost = 0 THEN 0.0 ELSE won::DOUBLE / (won + lost) END AS winRate,
       pipe::DOUBLE AS pipelineValue, wonv::DOUBLE AS wonValue,
       CASE WHEN won = 0 THEN 0.0 ELSE wonv::DOUBLE / won END AS avgDeal
FROM a
