-- Interviewer shown for queue assignments.
SELECT a.id, a.status,
  CASE WHEN a.interview_assigned_group = 'bishopric' THEN 'Bishopric' ELSE p.full_name END AS interviewer_display
FROM calling_assignments a LEFT JOIN profiles p ON p.id = a.interview_assigned_to
WHERE a.status IN ('Approved', 'Extended', 'Accepted', 'Sustained')
