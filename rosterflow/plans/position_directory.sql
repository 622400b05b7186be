-- Each calling with its active holders and vacancies.
WITH act AS (
  SELECT a.calling_id, m.full_name FROM calling_assignments a LEFT JOIN members m ON m.id = a.member_id
  WHERE a.status = 'Active'
),
per AS (
  SELECT calling_id, list_sort(list(DISTINCT full_name) FILTER (WHERE full_name IS NOT NULL)) AS holders, count(*) AS n
  FROM act GROUP BY 1
)
SELECT c.id AS calling_id, c.calling_name, c.organization, c.max_holders,
  coalesce(per.holders, []) AS holders, coalesce(per.n, 0) AS holder_count,
  CASE WHEN c.max_holders IS NULL THEN NULL ELSE greatest(c.max_holders - coalesce(per.n, 0), 0) END AS vacancies
FROM callings c LEFT JOIN per ON per.calling_id = c.id
