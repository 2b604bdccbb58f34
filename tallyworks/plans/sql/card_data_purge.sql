WITH due AS (
    SELECT card_id
    FROM {{cancelled_cards}}
    WHERE (SELECT max(tx_date)::DATE FROM card_transactions) - deactivation_date::DATE > 365
),
judged AS (
    SELECT 'card' AS table_name, creation_date AS time, id IN (FROM due) AS is_erased FROM card
    UNION ALL
    SELECT 'card_instance', creation_date, card_id IN (FROM due) FROM card_instance
    UNION ALL
    SELECT 'card_instance_shipping', creation_date,
        card_instance_id IN (SELECT id FROM card_instance WHERE card_id IN (FROM due))
    FROM card_instance_shipping
    UNION ALL
    SELECT 'card_transactions', tx_date, card_id IN (FROM due) FROM card_transactions
)
SELECT table_name, date_trunc('month', time)::DATE AS row_month,
    count(*) AS n_before, count(*) FILTER (is_erased IS NOT TRUE) AS n_after
FROM judged
GROUP BY ALL
