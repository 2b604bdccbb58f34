SELECT coalesce(p.transaction_currency, r.symbol) AS currency,
    CASE WHEN r.symbol IS NULL THEN 'missing' WHEN r.dollar <> 0 THEN 'ok' ELSE 'unusable' END
        AS rate_state,
    count(p.id) AS n_payments,
    count(p.id) - count(usd) AS n_unconverted,
    sum(transaction_amount) AS total_amount,
    sum(usd) AS total_usd
FROM {{valued_payments}} p FULL JOIN usd_rates r ON r.symbol = p.transaction_currency
GROUP BY 1, 2
