-- Rows each viewer may read per table.
WITH counts AS (
  SELECT 'members' AS table_name, count(*) AS n FROM members
  UNION ALL SELECT 'households' AS table_name, count(*) AS n FROM households
  UNION ALL SELECT 'callings' AS table_name, count(*) AS n FROM callings
  UNION ALL SELECT 'calling_assignments' AS table_name, count(*) AS n FROM calling_assignments
  UNION ALL SELECT 'visits' AS table_name, count(*) AS n FROM visits
  UNION ALL SELECT 'tasks' AS table_name, count(*) AS n FROM tasks
  UNION ALL SELECT 'contact_changes' AS table_name, count(*) AS n FROM contact_changes
  UNION ALL SELECT 'ministering_assignments' AS table_name, count(*) AS n FROM ministering_assignments
  UNION ALL SELECT 'map', count(*) FROM households WHERE latitude IS NOT NULL AND longitude IS NOT NULL
),
names AS (SELECT table_name FROM counts UNION ALL SELECT 'profiles')
SELECT p.id AS viewer_id, n.table_name,
  CASE WHEN n.table_name = 'profiles' THEN (SELECT count(*) FROM profiles q WHERE q.id = p.id)
       WHEN n.table_name = 'map' THEN CASE WHEN p.role IN ('bishop', 'rs_president', 'eq_president', 'bishopric', 'exec_sec', 'ward_clerk')
                                            THEN (SELECT n FROM counts WHERE table_name = 'map') ELSE 0 END
       ELSE (SELECT c.n FROM counts c WHERE c.table_name = n.table_name) END AS visible_count
FROM profiles p, names n
