-- Position of every member by status order, then name, then id.
SELECT row_number() OVER (ORDER BY
    CASE WHEN lcr_status IS NULL THEN 2 ELSE 0 END,
    coalesce(list_position(['active', 'active_ready_to_serve', 'active_serving', 'active_hold', 'less_active', 'not_active_contact_ok', 'unknown', 'do_not_contact', 'do_not_contact_hostile', 'check_for_moved_out', 'moved_out', 'deceased', 'on_mission', 'name_removed', 'name_removal_requested'], lcr_status), 16),
    lcr_status, full_name NULLS LAST, id) AS position,
  id
FROM members
