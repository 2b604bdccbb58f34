WITH live AS (
    SELECT card_id, activation_date,
        (SELECT max(tx_date) FROM card_transactions t WHERE t.card_id = l.card_id) AS last_used_date,
        (SELECT max(tx_date)::DATE FROM card_transactions) AS today
    FROM {{latest_instances}} l
    WHERE card_id IS NOT NULL AND activation_date IS NOT NULL AND deactivation_date IS NULL
)
SELECT card_id, activation_date, last_used_date,
    (today - greatest(activation_date, last_used_date)::DATE)::INT AS idle_days
FROM live
WHERE idle_days > 90
