-- Map cells at zoom 12 with Friend and recency-band counts, for leaders.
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
),
zooms AS (SELECT 12 AS zoom),
cells AS (
  SELECT p.*, z.zoom,
    CAST(floor((p.longitude + 180) / 360 * 256 * pow(2, z.zoom) / 40) AS BIGINT) AS cell_x,
    CAST(floor((0.5 - ln((1 + sin(radians(least(greatest(p.latitude, -85.0511287798), 85.0511287798))))
                       / (1 - sin(radians(least(greatest(p.latitude, -85.0511287798), 85.0511287798))))) / (4 * pi()))
               * 256 * pow(2, z.zoom) / 40) AS BIGINT) AS cell_y
  FROM points p, zooms z
  WHERE p.latitude <> 0 AND p.longitude <> 0
)
SELECT zoom, cell_x, cell_y, count(*) AS point_count,
  count(*) FILTER (WHERE kind = 'friend') AS friends,
  count(*) FILTER (WHERE kind = 'household' AND band = 'none') AS band_none,
  count(*) FILTER (WHERE kind = 'household' AND band = 'le_30') AS band_le_30,
  count(*) FILTER (WHERE kind = 'household' AND band = 'le_90') AS band_le_90,
  count(*) FILTER (WHERE kind = 'household' AND band = 'gt_90') AS band_gt_90
FROM cells
WHERE EXISTS (SELECT 1 FROM profiles WHERE role IN ('bishop', 'rs_president', 'eq_president', 'bishopric', 'exec_sec', 'ward_clerk'))
GROUP BY 1, 2, 3
