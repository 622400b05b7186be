-- Open tasks each viewer may see.
WITH viewers AS (SELECT id AS viewer_id, role, CASE role WHEN 'bishop' THEN 1 WHEN 'rs_president' THEN 2 WHEN 'eq_president' THEN 2 WHEN 'bishopric' THEN 3 WHEN 'exec_sec' THEN 3 WHEN 'ward_clerk' THEN 3 WHEN 'org_president' THEN 4 WHEN 'ward_council' THEN 5 END AS level FROM profiles WHERE CASE role WHEN 'bishop' THEN 1 WHEN 'rs_president' THEN 2 WHEN 'eq_president' THEN 2 WHEN 'bishopric' THEN 3 WHEN 'exec_sec' THEN 3 WHEN 'ward_clerk' THEN 3 WHEN 'org_president' THEN 4 WHEN 'ward_council' THEN 5 END IS NOT NULL)
SELECT w.viewer_id, t.id AS task_id, t.status, t.priority, t.due_date
FROM tasks t JOIN viewers w ON w.level <= coalesce(t.permission_level, 1)
WHERE t.status IN ('Not Started', 'In Progress')
