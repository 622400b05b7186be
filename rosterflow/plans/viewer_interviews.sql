-- Approved interviews waiting for each viewer.
WITH a AS (SELECT * FROM calling_assignments WHERE status = 'Approved' AND archived_at IS NULL),
hits AS (
  SELECT p.id AS viewer_id, a.id AS assignment_id, a.member_id, a.interview_date, 'person' AS via
  FROM a JOIN profiles p ON p.id = a.interview_assigned_to
  UNION ALL
  SELECT p.id, a.id, a.member_id, a.interview_date, 'group'
  FROM a JOIN profiles p ON p.role IN ('bishop', 'bishopric')
  WHERE a.interview_assigned_group = 'bishopric'
)
SELECT viewer_id, assignment_id, any_value(member_id) AS member_id, any_value(interview_date) AS interview_date, max(via) AS via
FROM hits GROUP BY 1, 2
