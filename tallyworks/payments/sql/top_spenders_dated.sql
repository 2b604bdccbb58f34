SELECT card_id,
    (row_number() OVER (ORDER BY sum(amount_usd) DESC NULLS LAST, card_id NULLS LAST))::INT AS place,
    sum(amount_usd) AS total_spent,
    sum(transaction_amount / nullif(r.dollar, 0)) AS total_at_current_rates,
    count(*) - count(amount_usd) AS n_unconverted
FROM {{tx_usd_dated}} p LEFT JOIN usd_rates r ON r.symbol = p.transaction_currency
GROUP BY card_id
QUALIFY place <= 10
