WITH pairs AS (
    SELECT t.*, i.id AS instance_id, i.activation_date,
        i.activation_date <= t.tx_date AS activated,
        activated AND coalesce(i.deactivation_date > t.tx_date, true) AS active
    FROM (SELECT DISTINCT id, card_id, tx_date FROM card_transactions) t
    LEFT JOIN card_instance i ON i.card_id = t.card_id
    WHERE t.card_id IS NOT NULL AND t.tx_date IS NOT NULL
)
SELECT id, card_id, tx_date,
    first(instance_id ORDER BY activation_date DESC, instance_id) FILTER (active) AS card_instance_id,
    CASE
        WHEN bool_or(active) THEN 'active'
        WHEN count(instance_id) = 0 THEN 'no_instance'
        WHEN bool_or(activated) THEN 'deactivated'
        ELSE 'not_activated'
    END AS verdict
FROM pairs
GROUP BY 1, 2, 3
