-- Point count and bounding box of drawable points.
WITH points AS (
  SELECT h.id AS point_id, 'household' AS kind, h.household_name AS name,
    CASE WHEN h.activity_status IS NULL OR h.activity_status = '' THEN 'Unknown' ELSE h.activity_status END AS status,
    h.latitude, h.longitude, l.d AS last_visit_date,
    CASE WHEN l.d IS NULL THEN 'none' WHEN DATE '2026-09-13' - l.d <= 30 THEN 'le_30'
         WHEN DATE '2026-09-13' - l.d <= 90 THEN 'le_90' ELSE 'gt_90' END AS band
  FROM households h
  LEFT JOIN (SELECT household_id, max(visit_date) AS d FROM visits WHERE household_id IS NOT NULL GROUP BY 1) l
    ON l.household_id = h.id
  WHERE h.latitude IS NOT NULL AND h.longitude IS NOT NULL
  UNION ALL
  SELECT 'friend-' || id, 'friend', full_name, 'Friend', latitude, longitude, NULL, NULL
  FROM members WHERE is_non_member IS NOT DISTINCT FROM true AND latitude IS NOT NULL AND longitude IS NOT NULL
)
SELECT count(*) AS point_count,
  count(*) FILTER (WHERE latitude <> 0 AND longitude <> 0) AS drawn_count,
  min(latitude) FILTER (WHERE latitude <> 0 AND longitude <> 0) AS min_latitude,
  max(latitude) FILTER (WHERE latitude <> 0 AND longitude <> 0) AS max_latitude,
  min(longitude) FILTER (WHERE latitude <> 0 AND longitude <> 0) AS min_longitude,
  max(longitude) FILTER (WHERE latitude <> 0 AND longitude <> 0) AS max_longitude
FROM points
