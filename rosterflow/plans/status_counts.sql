-- Rows per status for non-Friend members and for households.
SELECT 'members' AS table_name, lcr_status AS status, count(*) AS rows
FROM members WHERE is_non_member IS DISTINCT FROM true GROUP BY 2
UNION ALL
SELECT 'households', activity_status, count(*) FROM households GROUP BY 2
