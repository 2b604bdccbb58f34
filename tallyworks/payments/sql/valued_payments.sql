SELECT p.*, transaction_amount / nullif(r.dollar, 0) AS usd,
    date_trunc('month', tx_date)::DATE AS tx_month
FROM (
    SELECT id, card_id, transaction_amount, transaction_currency, min(tx_date) AS tx_date
    FROM card_transactions
    WHERE status = 'completed'
    GROUP BY ALL
) p
LEFT JOIN usd_rates r ON r.symbol = p.transaction_currency
