WITH in_use AS (
    SELECT * FROM card_instance
    WHERE activation_date IS NOT NULL
        AND (deactivation_date IS NULL OR deactivation_date > activation_date)
)
SELECT
    i.id AS card_instance_id,
    i.card_id,
    max(e.deactivation_date) AS inactive_since,
    i.activation_date AS reactivated_at,
    (i.activation_date::DATE - max(e.deactivation_date)::DATE)::INT AS gap_days
FROM in_use i
JOIN in_use e ON e.card_id = i.card_id AND (e.activation_date, e.id) < (i.activation_date, i.id)
GROUP BY i.id, i.card_id, i.activation_date
HAVING bool_and(coalesce(e.deactivation_date < i.activation_date, false))
