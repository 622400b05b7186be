-- Fingerprint and match keys of stored non-Friend members.
WITH fp AS (
  SELECT m.id,
    md5(concat_ws('|', coalesce(CAST(m.preferred_name AS VARCHAR), ''), coalesce(CAST(m.individual_email AS VARCHAR), ''), coalesce(CAST(m.individual_phone AS VARCHAR), ''), coalesce(CAST(m.address AS VARCHAR), ''), coalesce(CAST(m.city AS VARCHAR), ''), coalesce(CAST(m.state AS VARCHAR), ''), coalesce(CAST(m.zip AS VARCHAR), ''), coalesce(CAST(m.gender AS VARCHAR), ''), coalesce(CAST(m.birth_date AS VARCHAR), ''), coalesce(CAST(m.birthplace AS VARCHAR), ''), coalesce(CAST(m.spouse_name AS VARCHAR), ''), coalesce(CAST(m.marriage_date AS VARCHAR), ''), coalesce(CAST(m.is_single AS VARCHAR), ''), coalesce(CAST(m.marital_status AS VARCHAR), ''), coalesce(CAST(m.callings AS VARCHAR), ''), coalesce(CAST(m.callings_with_dates AS VARCHAR), ''), coalesce(CAST(m.temple_recommend_type AS VARCHAR), ''), coalesce(CAST(m.temple_recommend_status AS VARCHAR), ''), coalesce(CAST(m.temple_recommend_expiration AS VARCHAR), ''), coalesce(CAST(m.class_assignment AS VARCHAR), ''), coalesce(CAST(m.confirmation_date AS VARCHAR), ''), coalesce(CAST(m.has_children AS VARCHAR), ''), coalesce(CAST(m.is_born_in_covenant AS VARCHAR), ''), coalesce(CAST(m.is_convert AS VARCHAR), ''), coalesce(CAST(m.is_sealed_to_current_spouse AS VARCHAR), ''), coalesce(CAST(m.is_sealed_to_parents AS VARCHAR), ''), coalesce(CAST(m.is_sealed_to_prior_spouse AS VARCHAR), ''), coalesce(CAST(m.ministering_brothers AS VARCHAR), ''), coalesce(CAST(m.ministering_sisters AS VARCHAR), ''), coalesce(CAST(m.mission_country AS VARCHAR), ''), coalesce(CAST(m.mission_language AS VARCHAR), ''), coalesce(CAST(m.priesthood_office AS VARCHAR), ''), coalesce(CAST(m.priesthood AS VARCHAR), ''), coalesce(CAST(m.move_in_date AS VARCHAR), ''), coalesce(CAST(m.ordination_date AS VARCHAR), ''), coalesce(CAST(m.sealing_to_spouse AS VARCHAR), ''), coalesce(CAST(m.seminary_status AS VARCHAR), ''), coalesce(CAST(m.is_attending_seminary AS VARCHAR), ''), coalesce(CAST(m.potential_seminary_student AS VARCHAR), ''), coalesce(CAST(m.endowment_date AS VARCHAR), ''), coalesce(CAST(m.endowment_status AS VARCHAR), ''), coalesce(CAST(m.baptism_date AS VARCHAR), ''), coalesce(CAST(m.is_returned_missionary AS VARCHAR), ''), coalesce(CAST(hh.household_name AS VARCHAR), ''))) AS h,
    coalesce(m.original_full_name, m.full_name) AS match_full_name,
    m.preferred_name, hh.household_name
  FROM members m LEFT JOIN households hh ON hh.id = m.household_id
  WHERE m.is_non_member IS DISTINCT FROM true
)
SELECT id, h, match_full_name, preferred_name, household_name FROM fp
