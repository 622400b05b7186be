-- Members of flagged households, and missing members elsewhere.
WITH latest AS (SELECT max(lcr_last_seen_at) AS t FROM members),
c AS (
  SELECT m.*, h.household_name, h.activity_status FROM members m LEFT JOIN households h ON h.id = m.household_id
  WHERE m.is_non_member IS DISTINCT FROM true AND (m.lcr_status IS NULL OR m.lcr_status NOT IN ('deceased', 'moved_out', 'name_removed', 'on_mission', 'name_removal_requested'))
)
SELECT CASE WHEN activity_status IS NOT DISTINCT FROM 'Check for Moved Out' THEN 'flagged' ELSE 'missing' END AS list,
  household_id, household_name, id AS member_id, full_name, lcr_status,
  CASE WHEN lcr_status = 'unknown' THEN 'Missing + Unknown' END AS marker
FROM c
WHERE activity_status IS NOT DISTINCT FROM 'Check for Moved Out'
   OR lcr_last_seen_at IS NULL OR lcr_last_seen_at < (SELECT t FROM latest) - INTERVAL 1 HOUR
