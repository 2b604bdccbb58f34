SELECT id AS card_instance_id, card_id,
    row_number() OVER in_order AS generation,
    lag(id) OVER in_order AS replaced_instance_id,
    lag(deactivation_reason) OVER in_order AS reason,
    (activation_date::DATE - lag(deactivation_date::DATE) OVER in_order)::INT AS days_without_card
FROM card_instance
WHERE card_id IS NOT NULL
WINDOW in_order AS (PARTITION BY card_id ORDER BY creation_date NULLS FIRST, id)
QUALIFY generation > 1
