-- Locally active callings against the export's callings text.
WITH l AS (
  SELECT DISTINCT a.member_id, c.calling_name, true AS in_local FROM calling_assignments a JOIN callings c ON c.id = a.calling_id
  WHERE a.status = 'Active'
),
e AS (
  SELECT DISTINCT member_id, calling_name, true AS in_export FROM (
    SELECT id AS member_id, regexp_replace(unnest(string_split(callings, ', ')), '^\s+|\s+$', '', 'g') AS calling_name
    FROM members WHERE callings IS NOT NULL
  ) WHERE calling_name <> ''
)
SELECT CASE WHEN l.in_local THEN l.member_id ELSE e.member_id END AS member_id,
  coalesce(l.calling_name, e.calling_name) AS calling_name,
  CASE WHEN l.in_local AND e.in_export THEN 'both'
       WHEN l.in_local THEN 'local_only' ELSE 'export_only' END AS "where"
FROM l FULL OUTER JOIN e ON l.member_id = e.member_id AND l.calling_name = e.calling_name
