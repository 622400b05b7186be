-- Current and past callings of stored members.
SELECT a.id AS assignment_id, a.member_id, CASE WHEN a.status = 'Released' THEN 'past' ELSE 'current' END AS section,
  a.status, c.calling_name, c.organization, a.set_apart_date, a.released_date
FROM calling_assignments a LEFT JOIN callings c ON c.id = a.calling_id
WHERE a.member_id IN (SELECT id FROM members)
  AND (a.status = 'Released' OR (a.archived_at IS NULL AND a.status NOT IN ('Declined', 'Withdrawn')))
