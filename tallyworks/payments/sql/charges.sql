SELECT id, card_id, merchant_name, transaction_amount, transaction_currency, min(tx_date) AS tx_date
FROM card_transactions
WHERE status = 'completed' AND transaction_amount > 0 AND COLUMNS(*) IS NOT NULL
GROUP BY ALL
