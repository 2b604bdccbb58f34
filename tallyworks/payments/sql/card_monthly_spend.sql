SELECT card_id, tx_month,
    count(*) AS n_payments,
    count(*) - count(usd) AS n_unconverted,
    coalesce(sum(usd), 0) AS total_usd,
    sum(coalesce(sum(usd), 0)) OVER (PARTITION BY card_id ORDER BY tx_month) AS running_usd
FROM {{valued_payments}}
WHERE card_id IS NOT NULL AND tx_month IS NOT NULL
GROUP BY 1, 2
