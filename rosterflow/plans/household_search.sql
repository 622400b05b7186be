-- Every household with its status read, default search.
SELECT id, household_name,
  CASE WHEN activity_status IS NULL OR activity_status = '' THEN 'Unknown' ELSE activity_status END AS status_read
FROM households
