WITH moments AS (
    SELECT card_id, tx_date, count(DISTINCT id) AS n,
        epoch_us(tx_date) - lag(epoch_us(tx_date)) OVER (PARTITION BY card_id ORDER BY tx_date) AS gap
    FROM card_transactions
    WHERE card_id IS NOT NULL AND tx_date IS NOT NULL
    GROUP BY 1, 2
),
started AS (
    SELECT *, max(CASE WHEN gap <= 1800000000 THEN NULL ELSE tx_date END)
        OVER (PARTITION BY card_id ORDER BY tx_date) AS session_start
    FROM moments
)
SELECT card_id, session_start, max(tx_date) AS session_end, sum(n)::BIGINT AS n_events
FROM started
GROUP BY 1, 2
