SELECT id,
    CASE WHEN max(min(tx_date)::DATE) OVER () - min(tx_date)::DATE < 90 THEN 'test' ELSE 'train' END
        AS split,
    bool_or(status = 'declined') AS label
FROM card_transactions
WHERE status IS NOT NULL AND tx_date IS NOT NULL
GROUP BY id
