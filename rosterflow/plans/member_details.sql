-- Every member with sorted lists of active callings, ministered households, visits and tasks.
SELECT m.id AS member_id, m.full_name,
  CASE WHEN m.original_full_name IS DISTINCT FROM m.full_name THEN m.original_full_name END AS original_full_name,
  m.household_id, m.lcr_status,
  coalesce((SELECT list_sort(list(DISTINCT c.calling_name)) FROM calling_assignments a JOIN callings c ON c.id = a.calling_id
            WHERE a.member_id = m.id AND a.status = 'Active' AND c.calling_name IS NOT NULL), []) AS active_callings,
  coalesce((SELECT list_sort(list(DISTINCT x.household_id)) FROM ministering_assignments x
            WHERE x.minister_member_id = m.id AND x.household_id IS NOT NULL), []) AS ministered_household_ids,
  coalesce((SELECT list_sort(list(DISTINCT v.id)) FROM visits v WHERE v.member_id = m.id), []) AS visit_ids,
  coalesce((SELECT list_sort(list(DISTINCT t.id)) FROM tasks t WHERE t.member_id = m.id), []) AS task_ids
FROM members m
