-- NULLs per member column among non-Friends.
WITH nf AS (SELECT * FROM members WHERE is_non_member IS DISTINCT FROM true)
SELECT 'household_id' AS column_name, count(*) FILTER (WHERE household_id IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'full_name' AS column_name, count(*) FILTER (WHERE full_name IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'original_full_name' AS column_name, count(*) FILTER (WHERE original_full_name IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'preferred_name' AS column_name, count(*) FILTER (WHERE preferred_name IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'individual_email' AS column_name, count(*) FILTER (WHERE individual_email IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'individual_phone' AS column_name, count(*) FILTER (WHERE individual_phone IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'address' AS column_name, count(*) FILTER (WHERE address IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'city' AS column_name, count(*) FILTER (WHERE city IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'state' AS column_name, count(*) FILTER (WHERE state IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'zip' AS column_name, count(*) FILTER (WHERE zip IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'gender' AS column_name, count(*) FILTER (WHERE gender IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'birth_date' AS column_name, count(*) FILTER (WHERE birth_date IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'birthplace' AS column_name, count(*) FILTER (WHERE birthplace IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'spouse_name' AS column_name, count(*) FILTER (WHERE spouse_name IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'marriage_date' AS column_name, count(*) FILTER (WHERE marriage_date IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_single' AS column_name, count(*) FILTER (WHERE is_single IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'marital_status' AS column_name, count(*) FILTER (WHERE marital_status IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'callings' AS column_name, count(*) FILTER (WHERE callings IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'callings_with_dates' AS column_name, count(*) FILTER (WHERE callings_with_dates IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'temple_recommend_type' AS column_name, count(*) FILTER (WHERE temple_recommend_type IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'temple_recommend_status' AS column_name, count(*) FILTER (WHERE temple_recommend_status IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'temple_recommend_expiration' AS column_name, count(*) FILTER (WHERE temple_recommend_expiration IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'class_assignment' AS column_name, count(*) FILTER (WHERE class_assignment IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'confirmation_date' AS column_name, count(*) FILTER (WHERE confirmation_date IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'has_children' AS column_name, count(*) FILTER (WHERE has_children IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_born_in_covenant' AS column_name, count(*) FILTER (WHERE is_born_in_covenant IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_convert' AS column_name, count(*) FILTER (WHERE is_convert IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_sealed_to_current_spouse' AS column_name, count(*) FILTER (WHERE is_sealed_to_current_spouse IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_sealed_to_parents' AS column_name, count(*) FILTER (WHERE is_sealed_to_parents IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_sealed_to_prior_spouse' AS column_name, count(*) FILTER (WHERE is_sealed_to_prior_spouse IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'ministering_brothers' AS column_name, count(*) FILTER (WHERE ministering_brothers IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'ministering_sisters' AS column_name, count(*) FILTER (WHERE ministering_sisters IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'mission_country' AS column_name, count(*) FILTER (WHERE mission_country IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'mission_language' AS column_name, count(*) FILTER (WHERE mission_language IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'priesthood_office' AS column_name, count(*) FILTER (WHERE priesthood_office IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'priesthood' AS column_name, count(*) FILTER (WHERE priesthood IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'move_in_date' AS column_name, count(*) FILTER (WHERE move_in_date IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'ordination_date' AS column_name, count(*) FILTER (WHERE ordination_date IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'sealing_to_spouse' AS column_name, count(*) FILTER (WHERE sealing_to_spouse IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'seminary_status' AS column_name, count(*) FILTER (WHERE seminary_status IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_attending_seminary' AS column_name, count(*) FILTER (WHERE is_attending_seminary IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'potential_seminary_student' AS column_name, count(*) FILTER (WHERE potential_seminary_student IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'endowment_date' AS column_name, count(*) FILTER (WHERE endowment_date IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'endowment_status' AS column_name, count(*) FILTER (WHERE endowment_status IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'baptism_date' AS column_name, count(*) FILTER (WHERE baptism_date IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_returned_missionary' AS column_name, count(*) FILTER (WHERE is_returned_missionary IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'lcr_status' AS column_name, count(*) FILTER (WHERE lcr_status IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'lcr_last_seen_at' AS column_name, count(*) FILTER (WHERE lcr_last_seen_at IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'is_non_member' AS column_name, count(*) FILTER (WHERE is_non_member IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'latitude' AS column_name, count(*) FILTER (WHERE latitude IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'longitude' AS column_name, count(*) FILTER (WHERE longitude IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'updated_at' AS column_name, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(*) AS rows FROM nf
UNION ALL
SELECT 'notes' AS column_name, count(*) FILTER (WHERE notes IS NULL) AS null_count, count(*) AS rows FROM nf
