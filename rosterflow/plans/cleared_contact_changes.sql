-- Contact edits after the latest pull confirms some of them.
WITH pull AS (
  SELECT DISTINCT ON (source_file, row_number) *
  FROM export_rows
  WHERE pulled_at = (SELECT max(pulled_at) FROM export_rows)
),
rec AS (
  SELECT source_file, row_number, pulled_at,
    nullif(full_name, '') AS full_name,
    coalesce(nullif(head_of_house_and_spouse, ''), nullif(full_name, '')) AS household_name,
    nullif(preferred_name, '') AS preferred_name,
    nullif(individual_e_mail, '') AS individual_email,
    nullif(individual_phone, '') AS individual_phone,
    nullif(address_street_1, '') AS address,
    nullif(address_city, '') AS city,
    nullif(address_state_or_province, '') AS state,
    nullif(address_postal_code, '') AS zip,
    nullif(gender, '') AS gender,
    CASE WHEN regexp_matches(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(birth_date_1_jan_1990, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS birth_date,
    nullif(birthplace, '') AS birthplace,
    nullif(spouse_name, '') AS spouse_name,
    CASE WHEN regexp_matches(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(marriage_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS marriage_date,
    CASE lower(regexp_replace(is_single, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_single,
    CASE WHEN CASE lower(regexp_replace(is_married, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END THEN 'Married' WHEN CASE lower(regexp_replace(is_widowed, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END THEN 'Widowed' WHEN CASE lower(regexp_replace(is_divorced, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END THEN 'Divorced' WHEN CASE lower(regexp_replace(is_single, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END THEN 'Single' END AS marital_status,
    nullif(callings, '') AS callings,
    nullif(callings_with_date_sustained, '') AS callings_with_dates,
    nullif(temple_recommend_type, '') AS temple_recommend_type,
    nullif(temple_recommend_status, '') AS temple_recommend_status,
    CASE WHEN regexp_matches(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(temple_recommend_expiration_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS temple_recommend_expiration,
    nullif(class_assignment, '') AS class_assignment,
    CASE WHEN regexp_matches(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(confirmation_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS confirmation_date,
    CASE lower(regexp_replace(has_children, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_children,
    CASE lower(regexp_replace(is_born_in_covenant, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_born_in_covenant,
    CASE lower(regexp_replace(is_convert, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_convert,
    CASE lower(regexp_replace(is_sealed_to_current_spouse, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_sealed_to_current_spouse,
    CASE lower(regexp_replace(is_sealed_to_parents, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_sealed_to_parents,
    CASE lower(regexp_replace(is_sealed_to_a_prior_spouse, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_sealed_to_prior_spouse,
    nullif(ministering_brothers, '') AS ministering_brothers,
    nullif(ministering_sisters, '') AS ministering_sisters,
    nullif(mission_country, '') AS mission_country,
    nullif(mission_language, '') AS mission_language,
    nullif(priesthood_office, '') AS priesthood_office,
    nullif(priesthood, '') AS priesthood,
    CASE WHEN regexp_matches(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(move_in_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS move_in_date,
    CASE WHEN regexp_matches(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(ordination_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS ordination_date,
    CASE WHEN regexp_matches(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(sealing_to_spouse, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS sealing_to_spouse,
    nullif(seminary_status, '') AS seminary_status,
    CASE lower(regexp_replace(is_attending_seminary, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_attending_seminary,
    CASE lower(regexp_replace(potential_seminary_student, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS potential_seminary_student,
    CASE WHEN regexp_matches(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(endowment_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS endowment_date,
    nullif(endowment_status, '') AS endowment_status,
    CASE WHEN regexp_matches(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$') AND list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) IS NOT NULL THEN try_cast(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 3) || '-' || lpad(CAST(list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 2))) AS VARCHAR), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})\s+([A-Za-z]{3})\s+([0-9]{4})$', 1), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$') THEN try_cast(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 1) || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 2), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$', 3), 2, '0') AS DATE) WHEN regexp_matches(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$') THEN try_cast(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 3) || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 1), 2, '0') || '-' || lpad(regexp_extract(regexp_replace(baptism_date, '^\s+|\s+$', '', 'g'), '^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$', 2), 2, '0') AS DATE) END AS baptism_date,
    CASE lower(regexp_replace(is_returned_missionary, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_returned_missionary
  FROM pull
  WHERE nullif(full_name, '') IS NOT NULL
),
rec_h AS (
  SELECT *, md5(concat_ws('|', coalesce(CAST(preferred_name AS VARCHAR), ''), coalesce(CAST(individual_email AS VARCHAR), ''), coalesce(CAST(individual_phone AS VARCHAR), ''), coalesce(CAST(address AS VARCHAR), ''), coalesce(CAST(city AS VARCHAR), ''), coalesce(CAST(state AS VARCHAR), ''), coalesce(CAST(zip AS VARCHAR), ''), coalesce(CAST(gender AS VARCHAR), ''), coalesce(CAST(birth_date AS VARCHAR), ''), coalesce(CAST(birthplace AS VARCHAR), ''), coalesce(CAST(spouse_name AS VARCHAR), ''), coalesce(CAST(marriage_date AS VARCHAR), ''), coalesce(CAST(is_single AS VARCHAR), ''), coalesce(CAST(marital_status AS VARCHAR), ''), coalesce(CAST(callings AS VARCHAR), ''), coalesce(CAST(callings_with_dates AS VARCHAR), ''), coalesce(CAST(temple_recommend_type AS VARCHAR), ''), coalesce(CAST(temple_recommend_status AS VARCHAR), ''), coalesce(CAST(temple_recommend_expiration AS VARCHAR), ''), coalesce(CAST(class_assignment AS VARCHAR), ''), coalesce(CAST(confirmation_date AS VARCHAR), ''), coalesce(CAST(has_children AS VARCHAR), ''), coalesce(CAST(is_born_in_covenant AS VARCHAR), ''), coalesce(CAST(is_convert AS VARCHAR), ''), coalesce(CAST(is_sealed_to_current_spouse AS VARCHAR), ''), coalesce(CAST(is_sealed_to_parents AS VARCHAR), ''), coalesce(CAST(is_sealed_to_prior_spouse AS VARCHAR), ''), coalesce(CAST(ministering_brothers AS VARCHAR), ''), coalesce(CAST(ministering_sisters AS VARCHAR), ''), coalesce(CAST(mission_country AS VARCHAR), ''), coalesce(CAST(mission_language AS VARCHAR), ''), coalesce(CAST(priesthood_office AS VARCHAR), ''), coalesce(CAST(priesthood AS VARCHAR), ''), coalesce(CAST(move_in_date AS VARCHAR), ''), coalesce(CAST(ordination_date AS VARCHAR), ''), coalesce(CAST(sealing_to_spouse AS VARCHAR), ''), coalesce(CAST(seminary_status AS VARCHAR), ''), coalesce(CAST(is_attending_seminary AS VARCHAR), ''), coalesce(CAST(potential_seminary_student AS VARCHAR), ''), coalesce(CAST(endowment_date AS VARCHAR), ''), coalesce(CAST(endowment_status AS VARCHAR), ''), coalesce(CAST(baptism_date AS VARCHAR), ''), coalesce(CAST(is_returned_missionary AS VARCHAR), ''), coalesce(CAST(household_name AS VARCHAR), ''))) AS h FROM rec
),
fp AS (
  SELECT m.id,
    md5(concat_ws('|', coalesce(CAST(m.preferred_name AS VARCHAR), ''), coalesce(CAST(m.individual_email AS VARCHAR), ''), coalesce(CAST(m.individual_phone AS VARCHAR), ''), coalesce(CAST(m.address AS VARCHAR), ''), coalesce(CAST(m.city AS VARCHAR), ''), coalesce(CAST(m.state AS VARCHAR), ''), coalesce(CAST(m.zip AS VARCHAR), ''), coalesce(CAST(m.gender AS VARCHAR), ''), coalesce(CAST(m.birth_date AS VARCHAR), ''), coalesce(CAST(m.birthplace AS VARCHAR), ''), coalesce(CAST(m.spouse_name AS VARCHAR), ''), coalesce(CAST(m.marriage_date AS VARCHAR), ''), coalesce(CAST(m.is_single AS VARCHAR), ''), coalesce(CAST(m.marital_status AS VARCHAR), ''), coalesce(CAST(m.callings AS VARCHAR), ''), coalesce(CAST(m.callings_with_dates AS VARCHAR), ''), coalesce(CAST(m.temple_recommend_type AS VARCHAR), ''), coalesce(CAST(m.temple_recommend_status AS VARCHAR), ''), coalesce(CAST(m.temple_recommend_expiration AS VARCHAR), ''), coalesce(CAST(m.class_assignment AS VARCHAR), ''), coalesce(CAST(m.confirmation_date AS VARCHAR), ''), coalesce(CAST(m.has_children AS VARCHAR), ''), coalesce(CAST(m.is_born_in_covenant AS VARCHAR), ''), coalesce(CAST(m.is_convert AS VARCHAR), ''), coalesce(CAST(m.is_sealed_to_current_spouse AS VARCHAR), ''), coalesce(CAST(m.is_sealed_to_parents AS VARCHAR), ''), coalesce(CAST(m.is_sealed_to_prior_spouse AS VARCHAR), ''), coalesce(CAST(m.ministering_brothers AS VARCHAR), ''), coalesce(CAST(m.ministering_sisters AS VARCHAR), ''), coalesce(CAST(m.mission_country AS VARCHAR), ''), coalesce(CAST(m.mission_language AS VARCHAR), ''), coalesce(CAST(m.priesthood_office AS VARCHAR), ''), coalesce(CAST(m.priesthood AS VARCHAR), ''), coalesce(CAST(m.move_in_date AS VARCHAR), ''), coalesce(CAST(m.ordination_date AS VARCHAR), ''), coalesce(CAST(m.sealing_to_spouse AS VARCHAR), ''), coalesce(CAST(m.seminary_status AS VARCHAR), ''), coalesce(CAST(m.is_attending_seminary AS VARCHAR), ''), coalesce(CAST(m.potential_seminary_student AS VARCHAR), ''), coalesce(CAST(m.endowment_date AS VARCHAR), ''), coalesce(CAST(m.endowment_status AS VARCHAR), ''), coalesce(CAST(m.baptism_date AS VARCHAR), ''), coalesce(CAST(m.is_returned_missionary AS VARCHAR), ''), coalesce(CAST(hh.household_name AS VARCHAR), ''))) AS h,
    coalesce(m.original_full_name, m.full_name) AS match_full_name,
    m.preferred_name, hh.household_name
  FROM members m LEFT JOIN households hh ON hh.id = m.household_id
  WHERE m.is_non_member IS DISTINCT FROM true
),
k1 AS (SELECT match_full_name AS k, max(id) AS id FROM fp GROUP BY 1),
k2 AS (SELECT preferred_name AS kp, household_name AS kh, max(id) AS id FROM fp GROUP BY 1, 2),
matched AS (
  SELECT r.*, coalesce(k1.id, k2.id) AS member_id,
    CASE WHEN k1.id IS NOT NULL THEN 1 WHEN k2.id IS NOT NULL THEN 2 END AS match_pass
  FROM rec_h r
  LEFT JOIN k1 ON k1.k = r.full_name
  LEFT JOIN k2 ON k2.kp IS NOT DISTINCT FROM r.preferred_name AND k2.kh IS NOT DISTINCT FROM r.household_name
),
classified AS (
  SELECT m.*, f.h AS stored_h,
    CASE WHEN m.match_pass = 1 AND m.h = f.h THEN 'unchanged'
         WHEN m.match_pass = 1 THEN 'changed'
         WHEN m.match_pass = 2 THEN 'renamed'
         ELSE 'new' END AS change_type
  FROM matched m LEFT JOIN fp f ON f.id = m.member_id
),
pairs AS (
  SELECT r.household_name AS incoming_household_name, m.household_id AS stored_household_id, count(*) AS overlap_count
  FROM rec r JOIN members m ON coalesce(m.original_full_name, m.full_name) = r.full_name
  WHERE m.is_non_member IS DISTINCT FROM true AND m.household_id IS NOT NULL
  GROUP BY 1, 2
),
sizes AS (SELECT household_name, count(*) AS incoming_size FROM rec GROUP BY 1),
overlap AS (
  SELECT p.incoming_household_name, p.stored_household_id, hh.household_name AS stored_household_name,
    p.overlap_count, s.incoming_size
  FROM pairs p JOIN sizes s ON s.household_name = p.incoming_household_name
  LEFT JOIN households hh ON hh.id = p.stored_household_id
),
incoming AS (
  SELECT DISTINCT ON (household_name) household_name, address, city, state, zip,
    source_file AS first_source_file, row_number AS first_row_number
  FROM rec ORDER BY household_name, source_file, row_number
),
cand AS (
  SELECT * FROM overlap o
  WHERE o.overlap_count::DOUBLE / o.incoming_size >= 0.5
    AND o.stored_household_name IS DISTINCT FROM o.incoming_household_name
    AND NOT EXISTS (SELECT 1 FROM households h WHERE h.household_name = o.incoming_household_name)
),
best1 AS (
  SELECT * FROM cand
  QUALIFY row_number() OVER (PARTITION BY incoming_household_name
    ORDER BY overlap_count DESC, stored_household_name ASC NULLS LAST, stored_household_id) = 1
),
best2 AS (
  SELECT * FROM best1
  QUALIFY row_number() OVER (PARTITION BY stored_household_id ORDER BY overlap_count DESC, incoming_household_name) = 1
),
renames AS (
  SELECT b.stored_household_id AS household_id, b.stored_household_name AS old_name,
    b.incoming_household_name AS new_name, i.address, i.city, i.state, i.zip, b.overlap_count, b.incoming_size
  FROM best2 b JOIN incoming i ON i.household_name = b.incoming_household_name
),
as_of AS (SELECT max(pulled_at) AS t FROM export_rows),
hh1 AS (
  SELECT h.id, coalesce(r.new_name, h.household_name) AS household_name,
    h.activity_status, h.prior_activity_status
  FROM households h LEFT JOIN renames r ON r.household_id = h.id
),
hh2 AS (
  SELECT id, household_name, activity_status, prior_activity_status FROM hh1
  UNION ALL
  SELECT 'new:' || i.household_name, i.household_name, 'Unknown', NULL
  FROM incoming i WHERE NOT EXISTS (SELECT 1 FROM hh1 WHERE hh1.household_name = i.household_name)
),
hid AS (SELECT household_name, max(id) AS id FROM hh2 GROUP BY 1),
win AS (
  SELECT * FROM classified WHERE change_type IN ('changed', 'renamed')
  QUALIFY row_number() OVER (PARTITION BY member_id ORDER BY match_pass, source_file, row_number) = 1
),
m1 AS (
  SELECT m.id,
    CASE WHEN w.member_id IS NOT NULL THEN hid.id ELSE m.household_id END AS household_id,
    CASE WHEN w.member_id IS NULL THEN m.full_name
         WHEN nullif(w.preferred_name, '') IS NOT NULL THEN w.preferred_name
         WHEN w.match_pass = 2 THEN w.full_name ELSE m.original_full_name END AS full_name,
    CASE WHEN w.member_id IS NOT NULL THEN w.individual_phone ELSE m.individual_phone END AS individual_phone,
    CASE WHEN w.member_id IS NOT NULL THEN w.individual_email ELSE m.individual_email END AS individual_email,
    CASE WHEN w.member_id IS NOT NULL THEN w.address ELSE m.address END AS address,
    CASE WHEN w.member_id IS NOT NULL THEN w.city ELSE m.city END AS city,
    CASE WHEN w.member_id IS NOT NULL THEN w.state ELSE m.state END AS state,
    CASE WHEN w.member_id IS NOT NULL THEN w.zip ELSE m.zip END AS zip,
    m.lcr_status, m.is_non_member, m.lcr_last_seen_at
  FROM members m
  LEFT JOIN win w ON w.member_id = m.id
  LEFT JOIN hid ON hid.household_name = w.household_name
),
m2 AS (
  SELECT m1.* REPLACE (CASE WHEN m1.id IN (SELECT member_id FROM classified WHERE member_id IS NOT NULL)
      THEN (SELECT t FROM as_of) ELSE m1.lcr_last_seen_at END AS lcr_last_seen_at)
  FROM m1
),
m3 AS (
  SELECT id, household_id, full_name, lcr_status, is_non_member, lcr_last_seen_at FROM m2
  UNION ALL
  SELECT 'new:' || c.source_file || ':' || c.row_number, hid.id,
    coalesce(nullif(c.preferred_name, ''), c.full_name), 'unknown', false, (SELECT t FROM as_of)
  FROM classified c LEFT JOIN hid ON hid.household_name = c.household_name
  WHERE c.change_type = 'new'
),
presence AS (
  SELECT household_id,
    count(*) FILTER (WHERE is_non_member IS DISTINCT FROM true AND lcr_status IS NOT NULL
                     AND lcr_status NOT IN ('deceased', 'moved_out', 'name_removed', 'on_mission', 'name_removal_requested')) AS total_active,
    count(*) FILTER (WHERE is_non_member IS DISTINCT FROM true AND lcr_status IS NOT NULL
                     AND lcr_status NOT IN ('deceased', 'moved_out', 'name_removed', 'on_mission', 'name_removal_requested')
                     AND lcr_last_seen_at >= (SELECT t FROM as_of) - INTERVAL 1 HOUR) AS present_now
  FROM m3 WHERE household_id IS NOT NULL GROUP BY 1
),
flagged AS (
  SELECT h.id, h.household_name, 'Check for Moved Out' AS new_activity_status,
    coalesce(h.prior_activity_status, h.activity_status) AS new_prior_activity_status
  FROM hh2 h JOIN presence p ON p.household_id = h.id
  WHERE p.total_active > 0 AND p.present_now = 0
    AND h.activity_status IS DISTINCT FROM 'Check for Moved Out'
),
restored AS (
  SELECT h.id, h.household_name, coalesce(h.prior_activity_status, 'Active') AS new_activity_status,
    CAST(NULL AS VARCHAR) AS new_prior_activity_status
  FROM hh2 h JOIN presence p ON p.household_id = h.id
  WHERE h.activity_status = 'Check for Moved Out' AND p.present_now > 0
),
missing AS (
  SELECT id, full_name, household_id, lcr_status FROM m3
  WHERE is_non_member IS DISTINCT FROM true AND lcr_status IS NOT NULL AND lcr_status NOT IN ('deceased', 'moved_out', 'name_removed', 'on_mission', 'name_removal_requested')
    AND (lcr_last_seen_at IS NULL OR lcr_last_seen_at < (SELECT t FROM as_of) - INTERVAL 1 HOUR)
),
cleared AS (
  SELECT c.id FROM contact_changes c JOIN m1 ON m1.id = c.member_id
  WHERE c.synced_to_lcr = false
    AND c.field_name IN ('individual_phone', 'individual_email', 'address', 'city', 'state', 'zip')
    AND coalesce(c.new_value, '') = coalesce(CASE c.field_name
      WHEN 'individual_phone' THEN m1.individual_phone WHEN 'individual_email' THEN m1.individual_email
      WHEN 'address' THEN m1.address WHEN 'city' THEN m1.city WHEN 'state' THEN m1.state
      WHEN 'zip' THEN m1.zip END, '')
)
SELECT c.id, c.member_id, c.field_name, c.old_value, c.new_value, c.changed_by, c.changed_at,
  CASE WHEN k.id IS NOT NULL THEN true ELSE c.synced_to_lcr END AS synced_to_lcr,
  CASE WHEN k.id IS NOT NULL THEN (SELECT max(pulled_at) FROM export_rows) ELSE c.synced_at END AS synced_at,
  CASE WHEN k.id IS NOT NULL THEN 'lcr-import' ELSE c.synced_by END AS synced_by
FROM contact_changes c LEFT JOIN cleared k ON k.id = c.id
