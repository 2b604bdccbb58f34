WITH leaders AS (
    SELECT tx_month, card_id,
        (row_number() OVER (PARTITION BY tx_month ORDER BY sum(usd) DESC, card_id))::INT AS place,
        sum(usd) AS total_spent
    FROM {{valued_payments}}
    WHERE card_id IS NOT NULL AND tx_month IS NOT NULL AND usd IS NOT NULL
    GROUP BY 1, 2
    QUALIFY place <= 10
)
SELECT l.*, earlier.place AS previous_place
FROM leaders l
LEFT JOIN leaders earlier
    ON earlier.card_id = l.card_id AND earlier.tx_month + INTERVAL 1 MONTH = l.tx_month
