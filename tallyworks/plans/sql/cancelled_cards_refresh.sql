WITH latest AS (
    SELECT * FROM {{card_instance_upsert}}
    QUALIFY row_number() OVER (PARTITION BY card_id ORDER BY creation_date DESC NULLS LAST, id) = 1
)
SELECT coalesce(o.card_id, n.card_id) AS card_id,
    CASE
        WHEN o.deactivation_date IS NULL THEN 'added'
        WHEN n.deactivation_date IS NULL THEN 'removed'
        ELSE 'changed'
    END AS change_kind,
    o.deactivation_date AS old_deactivation_date,
    n.deactivation_date AS new_deactivation_date,
    o.n_days_active AS old_n_days_active,
    (n.deactivation_date::DATE - n.creation_date::DATE)::INT AS new_n_days_active
FROM {{cancelled_cards}} o
FULL JOIN (SELECT * FROM latest WHERE deactivation_date IS NOT NULL) n
    ON n.card_id IS NOT DISTINCT FROM o.card_id
WHERE o.deactivation_date IS DISTINCT FROM n.deactivation_date
    OR o.creation_date IS DISTINCT FROM n.creation_date
