-- Legacy statuses mapped to the current vocabulary.
SELECT 'households' AS table_name, id,
  CASE WHEN activity_status IN ('Active - Serving', 'Active - Ready to Serve', 'Active - Hold') THEN 'Active' WHEN activity_status = 'Less-Active' THEN 'Less Active' WHEN activity_status = 'Not Active - Contact OK' THEN 'Not Active' WHEN activity_status = 'Not Active - Unknown' THEN 'Unknown' ELSE activity_status END AS status,
  CASE WHEN prior_activity_status IN ('Active - Serving', 'Active - Ready to Serve', 'Active - Hold') THEN 'Active' WHEN prior_activity_status = 'Less-Active' THEN 'Less Active' WHEN prior_activity_status = 'Not Active - Contact OK' THEN 'Not Active' WHEN prior_activity_status = 'Not Active - Unknown' THEN 'Unknown' ELSE prior_activity_status END AS prior_status
FROM households
UNION ALL
SELECT 'members', id, CASE WHEN lcr_status = 'not_active_unknown' THEN 'unknown' ELSE lcr_status END, NULL
FROM members
