-- Open assignments per viewer, hiding own-organisation presidencies from organisation presidents.
SELECT p.id AS viewer_id, a.id AS assignment_id, a.status, c.calling_name, c.organization, a.member_id
FROM calling_assignments a
LEFT JOIN callings c ON c.id = a.calling_id
CROSS JOIN profiles p
WHERE a.archived_at IS NULL
  AND a.status IN ('Discussing', 'Proposed', 'Approved', 'Extended', 'Accepted', 'Sustained', 'Set Apart', 'Active',
                   'On Hold', 'Pending Release', 'Released', 'Declined', 'Withdrawn')
  AND NOT coalesce(p.role = 'org_president'
        AND c.calling_name IN ('Relief Society President', 'Elders Quorum President', 'Sunday School President',
                               'Young Women President', 'Primary President')
        AND c.organization = p.org, false)
