-- Display label of every member status.
SELECT id, lcr_status,
  CASE lcr_status
    WHEN 'active' THEN 'Active'
    WHEN 'active_ready_to_serve' THEN 'Active - Ready to Serve'
    WHEN 'active_serving' THEN 'Active - Serving'
    WHEN 'active_hold' THEN 'Active - Hold'
    WHEN 'less_active' THEN 'Less-Active'
    WHEN 'not_active_contact_ok' THEN 'Not Active - Contact OK'
    WHEN 'unknown' THEN 'Unknown'
    WHEN 'do_not_contact' THEN 'Do NOT Contact'
    WHEN 'do_not_contact_hostile' THEN 'Do NOT Contact - Hostile'
    WHEN 'check_for_moved_out' THEN 'Check for Moved Out'
    WHEN 'moved_out' THEN 'Moved Out'
    WHEN 'deceased' THEN 'Deceased'
    WHEN 'on_mission' THEN 'On Mission'
    WHEN 'name_removed' THEN 'Name Removed'
    WHEN 'name_removal_requested' THEN 'Name Removal Requested'
  END AS label
FROM members
