-- Files per mirror action, every action listed.
WITH s AS (
  SELECT DISTINCT ON (path) path, md5 FROM mirror_files
  WHERE side = 'source'
    AND NOT list_has_any(string_split(path, '/'), ['.git', 'node_modules'])
    AND string_split(path, '/')[-1] <> '.DS_Store'
),
t AS (SELECT DISTINCT ON (path) path, md5 FROM mirror_files WHERE side = 'target'),
a AS (
  SELECT CASE WHEN t.path IS NULL THEN 'created' WHEN t.md5 IS NULL OR t.md5 IS DISTINCT FROM s.md5 THEN 'updated'
              ELSE 'skip' END AS action
  FROM s LEFT JOIN t ON t.path = s.path
)
SELECT k.action, (SELECT count(*) FROM a WHERE a.action = k.action) AS files
FROM (VALUES ('created'), ('updated'), ('skip')) k(action)
