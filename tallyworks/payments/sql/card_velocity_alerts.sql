WITH attempts AS (
    SELECT card_id, id, min(tx_date) AS tx_date, bool_or(status = 'declined') AS declined
    FROM card_transactions
    WHERE card_id IS NOT NULL AND tx_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT card_id, id, tx_date,
    count(*) OVER recent AS n_attempts,
    count(CASE WHEN declined THEN 1 END) OVER recent AS n_declined
FROM attempts
WINDOW recent AS (
    PARTITION BY card_id ORDER BY tx_date
    RANGE BETWEEN INTERVAL 600 SECONDS PRECEDING AND CURRENT ROW
)
QUALIFY n_attempts >= 5
