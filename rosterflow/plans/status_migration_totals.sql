-- Household totals per status before and after the migration.
WITH b AS (SELECT activity_status AS s FROM households),
a AS (SELECT CASE WHEN activity_status IN ('Active - Serving', 'Active - Ready to Serve', 'Active - Hold') THEN 'Active' WHEN activity_status = 'Less-Active' THEN 'Less Active' WHEN activity_status = 'Not Active - Contact OK' THEN 'Not Active' WHEN activity_status = 'Not Active - Unknown' THEN 'Unknown' ELSE activity_status END AS s FROM households),
k AS (SELECT s FROM b UNION SELECT s FROM a)
SELECT k.s AS status,
  (SELECT count(*) FROM b WHERE b.s IS NOT DISTINCT FROM k.s) AS before,
  (SELECT count(*) FROM a WHERE a.s IS NOT DISTINCT FROM k.s) AS after
FROM k
