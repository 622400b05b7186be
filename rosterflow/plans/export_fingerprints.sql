-- Fingerprint of every normalised export record of every pull.
WITH pull AS (
  SELECT DISTINCT ON (source_file, row_number) * FROM export_rows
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
)
SELECT source_file, row_number, full_name, h FROM rec_h
