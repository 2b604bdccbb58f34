WITH counts AS (
    SELECT merchant_name, count(DISTINCT card_id) AS n_cards, count(DISTINCT id) AS n_ids,
        count(DISTINCT id) FILTER (status = 'declined') AS n_declined
    FROM card_transactions
    GROUP BY 1
),
turnover AS (
    SELECT merchant_name, sum(transaction_amount / nullif(dollar, 0)) AS usd
    FROM (SELECT DISTINCT * EXCLUDE (tx_date) FROM card_transactions WHERE status = 'completed')
    JOIN usd_rates ON symbol = transaction_currency
    GROUP BY 1
)
SELECT c.*, n_declined / n_ids AS decline_rate, coalesce(usd, 0) AS total_usd,
    coalesce(usd, 0) / nullif(sum(usd) OVER (), 0) AS usd_share
FROM counts c LEFT JOIN turnover t ON t.merchant_name IS NOT DISTINCT FROM c.merchant_name
