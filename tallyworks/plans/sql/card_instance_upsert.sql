SELECT *, NULL::BIGINT AS last_update_id
FROM card_instance
WHERE id NOT IN (SELECT id FROM card_instance_updates)
UNION ALL
SELECT DISTINCT * EXCLUDE (update_id, exported_at), update_id
FROM card_instance_updates
WHERE update_id IN (SELECT max(update_id) FROM card_instance_updates GROUP BY id)
