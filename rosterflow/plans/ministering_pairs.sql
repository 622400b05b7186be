-- Ministering assignments with minister and household names.
SELECT a.id, a.assignment_type, a.minister_member_id, m.full_name AS minister_name, a.household_id, h.household_name
FROM ministering_assignments a
LEFT JOIN members m ON m.id = a.minister_member_id
LEFT JOIN households h ON h.id = a.household_id
