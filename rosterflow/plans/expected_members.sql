-- Members a pull is expected to contain.
SELECT id, full_name, household_id, lcr_status, lcr_last_seen_at FROM members
WHERE is_non_member IS DISTINCT FROM true AND lcr_status IS NOT NULL AND lcr_status NOT IN ('deceased', 'moved_out', 'name_removed', 'on_mission', 'name_removal_requested')
