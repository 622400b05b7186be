-- Export date columns parsed, every distinct export row.
WITH pull AS (
  SELECT DISTINCT ON (source_file, row_number) * FROM export_rows
)
SELECT source_file, row_number,
  CASE WHEN regexp_matches(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS birth_date_1_jan_1990,
  CASE WHEN regexp_matches(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS marriage_date,
  CASE WHEN regexp_matches(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS confirmation_date,
  CASE WHEN regexp_matches(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS move_in_date,
  CASE WHEN regexp_matches(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS ordination_date,
  CASE WHEN regexp_matches(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS sealing_to_spouse,
  CASE WHEN regexp_matches(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS endowment_date,
  CASE WHEN regexp_matches(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS baptism_date,
  CASE WHEN regexp_matches(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS temple_recommend_expiration_date
FROM pull
