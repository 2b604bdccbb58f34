SELECT id, card_id, transaction_amount, transaction_currency, tx_date::DATE AS tx_day,
    valid_from AS rate_date, dollar, transaction_amount / dollar AS amount_usd
FROM {{valued_payments}} p
ASOF LEFT JOIN {{daily_rates_load}} r
    ON r.symbol = p.transaction_currency AND p.tx_date::DATE >= r.valid_from
