-- Pairs of stored people who agree on at least two of four values.
WITH m AS (
  SELECT id, birth_date,
    nullif(lower(regexp_replace(individual_email, '^\s+|\s+$', '', 'g')), '') AS email,
    nullif(lower(regexp_replace(regexp_replace(full_name, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')), '') AS name,
    nullif(regexp_replace(individual_phone, '[^0-9]', '', 'g'), '') AS phone
  FROM members
),
p AS (
  SELECT a.id AS member_a, b.id AS member_b,
    list_filter([CASE WHEN a.birth_date = b.birth_date THEN 'birth_date' END, CASE WHEN a.email = b.email THEN 'email' END,
                 CASE WHEN a.name = b.name THEN 'name' END, CASE WHEN a.phone = b.phone THEN 'phone' END],
                lambda x: x IS NOT NULL) AS agrees_on
  FROM m a JOIN m b ON a.id < b.id
)
SELECT * FROM p WHERE len(agrees_on) >= 2
