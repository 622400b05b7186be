-- Contact edits not yet entered upstream, with a per-member count.
WITH p AS (
  SELECT c.*, m.full_name FROM contact_changes c JOIN members m ON m.id = c.member_id
  WHERE c.synced_to_lcr IS DISTINCT FROM true AND m.is_non_member IS DISTINCT FROM true
)
SELECT id AS change_id, member_id, full_name, field_name, old_value, new_value, changed_at,
  count(*) OVER (PARTITION BY member_id) AS member_pending_count
FROM p
