-- Releases, sustainings and set-aparts to record upstream.
SELECT CASE WHEN a.status IN ('Pending Release', 'Released') THEN 'release'
            WHEN a.status = 'Accepted' THEN 'sustain' ELSE 'set_apart' END AS section,
  a.id AS assignment_id, c.calling_name, m.full_name AS member_name, a.released_at
FROM calling_assignments a
LEFT JOIN callings c ON c.id = a.calling_id
LEFT JOIN members m ON m.id = a.member_id
WHERE a.status IN ('Pending Release', 'Released', 'Accepted', 'Sustained')
