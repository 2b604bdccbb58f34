WITH moves AS (
    SELECT lag(status) OVER in_order AS from_status, status AS to_status,
        (epoch_us(entered) - epoch_us(lag(entered) OVER in_order)) / 1e6 AS wait
    FROM (
        SELECT id, status, min(tx_date) AS entered
        FROM card_transactions
        WHERE status IS NOT NULL AND tx_date IS NOT NULL
        GROUP BY 1, 2
    )
    WINDOW in_order AS (PARTITION BY id ORDER BY entered, status = 'pending' DESC, status)
)
SELECT from_status, to_status, count(*) AS n, avg(wait) AS mean_seconds, max(wait) AS max_seconds
FROM moves
WHERE from_status IS NOT NULL
GROUP BY 1, 2
