-- Interviewer selection per assignment and its re-encoding; a rejected selection sets neither column.
WITH s AS (
  SELECT id,
    CASE WHEN interview_assigned_group = 'bishopric' THEN 'bishopric'
         WHEN interview_assigned_to IS NOT NULL THEN interview_assigned_to ELSE '' END AS selection
  FROM calling_assignments
),
v AS (
  SELECT *, selection IN ('bishopric', '', 'none')
    OR regexp_matches(selection, '^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}$') AS ok
  FROM s
)
SELECT id, selection,
  CASE WHEN NOT ok OR selection IN ('bishopric', '', 'none') THEN NULL ELSE selection END AS interview_assigned_to,
  CASE WHEN selection = 'bishopric' THEN 'bishopric' END AS interview_assigned_group
FROM v
