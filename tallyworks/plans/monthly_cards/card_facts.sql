-- Every card with what the other reports say of it. In Spark SQL.
SELECT
    card_lifecycle.*,
    slow_cards.card_id IS NOT NULL AS is_slow,
    cancelled_cards.card_id IS NOT NULL AS is_cancelled,
    n_days_active,
    total_spent
FROM card_lifecycle
LEFT JOIN slow_cards ON slow_cards.card_id = card_lifecycle.card_id
LEFT JOIN cancelled_cards ON cancelled_cards.card_id = card_lifecycle.card_id
LEFT JOIN top_spenders ON top_spenders.card_id = card_lifecycle.card_id
