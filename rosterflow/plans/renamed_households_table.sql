-- Households after the latest pull's renames.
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
)
SELECT h.id,
  CASE WHEN r.household_id IS NOT NULL THEN r.new_name ELSE h.household_name END AS household_name,
  CASE WHEN r.household_id IS NOT NULL THEN r.address ELSE h.address END AS address,
  CASE WHEN r.household_id IS NOT NULL THEN r.city ELSE h.city END AS city,
  CASE WHEN r.household_id IS NOT NULL THEN r.state ELSE h.state END AS state,
  CASE WHEN r.household_id IS NOT NULL THEN r.zip ELSE h.zip END AS zip,
  h.activity_status, h.prior_activity_status, h.latitude, h.longitude,
  CASE WHEN r.household_id IS NOT NULL THEN (SELECT max(pulled_at) FROM export_rows) ELSE h.updated_at END AS updated_at
FROM households h LEFT JOIN renames r ON r.household_id = h.id
