-- Rows of visits and tasks in the extract of each role.
WITH roles(role, level) AS (VALUES
  ('bishop', 1), ('rs_president', 2), ('eq_president', 2), ('bishopric', 3), ('exec_sec', 3),
  ('ward_clerk', 3), ('org_president', 4), ('ward_council', 5)),
rows AS (
  SELECT 'visits' AS table_name, id AS row_id,
    CASE WHEN private_to_bishop THEN 1
         ELSE least(coalesce(permission_level, 1),
                    CASE sensitivity WHEN 'leadership' THEN 2 WHEN 'bishopric' THEN 3 WHEN 'ward_council' THEN 5 ELSE 1 END)
    END AS open_to
  FROM visits
  UNION ALL
  SELECT 'tasks', id, coalesce(permission_level, 1) FROM tasks)
SELECT role, table_name, row_id FROM roles JOIN rows ON level <= open_to
