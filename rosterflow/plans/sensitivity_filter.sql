-- Visits and tasks each viewer may see.
WITH viewers AS (SELECT id AS viewer_id, role, CASE role WHEN 'bishop' THEN 1 WHEN 'rs_president' THEN 2 WHEN 'eq_president' THEN 2 WHEN 'bishopric' THEN 3 WHEN 'exec_sec' THEN 3 WHEN 'ward_clerk' THEN 3 WHEN 'org_president' THEN 4 WHEN 'ward_council' THEN 5 END AS level FROM profiles WHERE CASE role WHEN 'bishop' THEN 1 WHEN 'rs_president' THEN 2 WHEN 'eq_president' THEN 2 WHEN 'bishopric' THEN 3 WHEN 'exec_sec' THEN 3 WHEN 'ward_clerk' THEN 3 WHEN 'org_president' THEN 4 WHEN 'ward_council' THEN 5 END IS NOT NULL)
SELECT w.viewer_id, 'visits' AS table_name, v.id AS row_id
FROM visits v JOIN viewers w ON w.level <= CASE WHEN v.private_to_bishop IS NOT DISTINCT FROM true THEN 1 ELSE least(coalesce(v.permission_level, 1), coalesce(CASE v.sensitivity WHEN 'bishop_only' THEN 1 WHEN 'leadership' THEN 2 WHEN 'bishopric' THEN 3 WHEN 'ward_council' THEN 5 END, 1)) END
UNION ALL
SELECT w.viewer_id, 'tasks', t.id FROM tasks t JOIN viewers w ON w.level <= coalesce(t.permission_level, 1)
