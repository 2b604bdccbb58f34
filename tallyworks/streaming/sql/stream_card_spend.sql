SELECT card_id, count(*) AS n_payments, count(*) - count(usd) AS n_unconverted,
    sum(usd) AS total_spent
FROM {{valued_payments}}
GROUP BY 1
