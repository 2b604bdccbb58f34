SELECT date_trunc('month', tx_day)::DATE AS tx_month, transaction_currency AS currency,
    count(*) AS n_payments,
    sum(amount_usd) AS dated_usd,
    sum(transaction_amount / r.dollar) AS current_usd,
    sum(transaction_amount / r.dollar - amount_usd) AS difference_usd
FROM {{tx_usd_dated}} p
JOIN usd_rates r ON r.symbol = p.transaction_currency AND r.dollar <> 0
WHERE amount_usd IS NOT NULL
GROUP BY ALL
