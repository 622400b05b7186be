-- Every household with sorted id lists of its members, ministers, visits and tasks.
SELECT h.id AS household_id, h.household_name, h.activity_status,
  coalesce((SELECT list_sort(list(DISTINCT m.id)) FROM members m WHERE m.household_id = h.id), []) AS member_ids,
  coalesce((SELECT list_sort(list(DISTINCT a.minister_member_id)) FROM ministering_assignments a WHERE a.household_id = h.id), []) AS minister_ids,
  coalesce((SELECT list_sort(list(DISTINCT v.id)) FROM visits v WHERE v.household_id = h.id), []) AS visit_ids,
  coalesce((SELECT list_sort(list(DISTINCT t.id)) FROM tasks t WHERE t.household_id = h.id), []) AS task_ids
FROM households h
