-- Marital status from the four marital flags, every distinct export row.
WITH pull AS (
  SELECT DISTINCT ON (source_file, row_number) * FROM export_rows
)
SELECT source_file, row_number, CASE WHEN CASE lower(regexp_replace(is_married, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END THEN 'Married' WHEN CASE lower(regexp_replace(is_widowed, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END THEN 'Widowed' WHEN CASE lower(regexp_replace(is_divorced, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END THEN 'Divorced' WHEN CASE lower(regexp_replace(is_single, '^\s+|\s+$', '', 'g')) WHEN 'yes' THEN true WHEN 'no' THEN false END THEN 'Single' END AS marital_status FROM pull
