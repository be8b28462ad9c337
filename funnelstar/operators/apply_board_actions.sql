-- uses: _board_fold
-- The lead table after the batch of board actions (DuckDB).
WITH last AS (
  SELECT lead_id, arg_max(stage, k) AS stage, arg_max(requestedAt, k) AS updatedAt FROM _board_fold GROUP BY lead_id),
created AS (
  SELECT f.lead_id AS id, a.customerName, a.projectType, a.estimatedValue, 'new' AS stage, a.requestedAt AS createdAt,
         a.requestedAt AS updatedAt, a.rep_id, a.leadSource_id
  FROM _board_fold f JOIN (SELECT DISTINCT ON (action_id) * FROM board_actions) a ON a.action_id = f.action_id
  WHERE f.is_create),
base AS (
  SELECT id, customerName, projectType, estimatedValue, stage, createdAt, updatedAt, rep_id, leadSource_id FROM app_leads
  UNION ALL SELECT * FROM created)
SELECT b.id, b.customerName, b.projectType, b.estimatedValue, COALESCE(l.stage, b.stage) AS stage, b.createdAt,
       COALESCE(l.updatedAt, b.updatedAt) AS updatedAt, b.rep_id, b.leadSource_id
FROM base b LEFT JOIN last l ON l.lead_id = b.id
