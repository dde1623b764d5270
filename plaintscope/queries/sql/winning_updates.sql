-- The newest usable version of each complaint, as its 18 fields and its update_id.
SELECT DISTINCT ON (complaint_id) * EXCLUDE (update_id, delivery_date, revised_at), update_id
FROM {{usable_updates}}
ORDER BY revised_at DESC, update_id DESC
