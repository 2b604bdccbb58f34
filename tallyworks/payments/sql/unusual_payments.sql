SELECT id, card_id, transaction_amount, transaction_currency, tx_date, usd AS amount_usd,
    median(usd) OVER (PARTITION BY card_id) AS median_usd
FROM {{valued_payments}}
WHERE card_id IS NOT NULL AND usd > 0
QUALIFY count(*) OVER (PARTITION BY card_id) >= 10 AND usd > 20 * median_usd
