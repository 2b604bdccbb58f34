SELECT card_id, ln(count(*)) AS log_count, avg(ln(usd)) AS mean_log_usd,
    avg((hour(tx_date) < 6)::INT) AS night_share
FROM {{valued_payments}}
WHERE card_id IS NOT NULL AND tx_date IS NOT NULL AND usd > 0
GROUP BY card_id
