SELECT i.id AS card_instance_id, i.card_id, deactivation_date AS lost_at, count(p.id) AS n_payments,
    coalesce(sum(round(100 * usd)), 0) / 100 AS total_usd
FROM card_instance i
LEFT JOIN {{valued_payments}} p
    ON p.card_id = i.card_id
    AND tx_date BETWEEN deactivation_date - INTERVAL 3 DAY AND deactivation_date
WHERE deactivation_reason = 'reported_lost'
    AND i.card_id IS NOT NULL
    AND deactivation_date IS NOT NULL
GROUP BY ALL
