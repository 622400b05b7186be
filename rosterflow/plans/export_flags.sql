-- Yes/no export columns as booleans, every distinct export row.
WITH pull AS (
  SELECT DISTINCT ON (source_file, row_number) * FROM export_rows
)
SELECT source_file, row_number,
  CASE lower(regexp_replace(is_single, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_single,
  CASE lower(regexp_replace(has_children, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS has_children,
  CASE lower(regexp_replace(is_born_in_covenant, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_born_in_covenant,
  CASE lower(regexp_replace(is_convert, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_convert,
  CASE lower(regexp_replace(is_sealed_to_current_spouse, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_sealed_to_current_spouse,
  CASE lower(regexp_replace(is_sealed_to_parents, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_sealed_to_parents,
  CASE lower(regexp_replace(is_sealed_to_a_prior_spouse, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_sealed_to_a_prior_spouse,
  CASE lower(regexp_replace(is_attending_seminary, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_attending_seminary,
  CASE lower(regexp_replace(potential_seminary_student, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS potential_seminary_student,
  CASE lower(regexp_replace(is_returned_missionary, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_returned_missionary,
  CASE lower(regexp_replace(is_married, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_married,
  CASE lower(regexp_replace(is_widowed, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_widowed,
  CASE lower(regexp_replace(is_divorced, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END AS is_divorced
FROM pull
