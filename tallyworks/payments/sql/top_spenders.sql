SELECT card_id, sum(usd) AS total_spent
FROM {{valued_payments}}
GROUP BY card_id
ORDER BY total_spent DESC NULLS LAST, card_id NULLS LAST
LIMIT 10
