-- Members matching the text 'mar', positioned by name then id.
WITH hit AS (
  SELECT * FROM members
  WHERE coalesce(contains(lower(full_name), 'mar'), false) OR coalesce(contains(lower(preferred_name), 'mar'), false)
     OR coalesce(contains(lower(individual_email), 'mar'), false) OR coalesce(contains(lower(individual_phone), 'mar'), false)
     OR coalesce(contains(lower(address), 'mar'), false) OR coalesce(contains(lower(city), 'mar'), false)
)
SELECT row_number() OVER (ORDER BY full_name NULLS LAST, id) AS position, id, full_name, lcr_status,
  is_non_member IS NOT DISTINCT FROM true AS is_friend
FROM hit
