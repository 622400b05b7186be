-- Latest visit per household as of 2026-09-13 and its band.
WITH last AS (SELECT household_id, max(visit_date) AS d FROM visits WHERE household_id IS NOT NULL GROUP BY 1)
SELECT h.id AS household_id, l.d AS last_visit_date, CAST(DATE '2026-09-13' - l.d AS INTEGER) AS days_since,
  CASE WHEN l.d IS NULL THEN 'none' WHEN DATE '2026-09-13' - l.d <= 30 THEN 'le_30'
       WHEN DATE '2026-09-13' - l.d <= 90 THEN 'le_90' ELSE 'gt_90' END AS band
FROM households h LEFT JOIN last l ON l.household_id = h.id
