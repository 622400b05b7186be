-- Display and identity names by the display-name rule.
WITH o AS (
  SELECT id, preferred_name,
    CASE WHEN original_full_name IS NULL OR original_full_name = '' THEN full_name ELSE original_full_name END AS original_full_name
  FROM members
)
SELECT id,
  CASE WHEN preferred_name IS NULL OR preferred_name = '' THEN original_full_name ELSE preferred_name END AS full_name,
  original_full_name
FROM o
