-- Board actions folded one by one per lead with a recursive walk (DuckDB).
WITH RECURSIVE acts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY action_id) AS dup FROM board_actions) WHERE dup = 1),
o AS (
  SELECT a.*, l.stage AS s0, l.id IS NOT NULL AS existed,
         row_number() OVER (PARTITION BY a.lead_id ORDER BY a.requestedAt, a.action_id COLLATE "C") AS k
  FROM acts a LEFT JOIN app_leads l ON l.id = a.lead_id),
walk AS (
  SELECT lead_id, CAST(0 AS BIGINT) AS k, existed AS ex, s0 AS stage, CAST(NULL AS VARCHAR) AS action_id,
         FALSE AS effective, FALSE AS is_create, CAST(NULL AS TIMESTAMPTZ) AS requestedAt
  FROM (SELECT DISTINCT lead_id, existed, s0 FROM o)
  UNION ALL
  SELECT o.lead_id, o.k,
         w.ex OR o.action = 'create',
         CASE WHEN NOT w.ex AND o.action = 'create' THEN 'new'
              WHEN NOT w.ex THEN w.stage
              WHEN o.action = 'lost' THEN 'lost'
              WHEN o.action = 'advance' AND w.stage = 'new' THEN 'consult'
              WHEN o.action = 'advance' AND w.stage = 'consult' THEN 'quote'
              WHEN o.action = 'advance' AND w.stage = 'quote' THEN 'won'
              ELSE w.stage END,
         o.action_id,
         (NOT w.ex AND o.action = 'create') OR (w.ex AND o.action = 'lost')
           OR (w.ex AND o.action = 'advance' AND w.stage IN ('new', 'consult', 'quote')),
         NOT w.ex AND o.action = 'create',
         o.requestedAt
  FROM walk w JOIN o ON o.lead_id = w.lead_id AND o.k = w.k + 1)
SELECT * FROM walk WHERE effective
