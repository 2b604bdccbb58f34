WITH paying AS (SELECT * FROM {{ledger_records}} WHERE fee > 0)
SELECT block_height, page, pos,
    CASE
        WHEN dense_rank() OVER (ORDER BY block_height)
            <= (SELECT ceil(4 * count(DISTINCT block_height) / 5) FROM paying)
        THEN 'train'
        ELSE 'test'
    END AS split,
    fee
FROM paying
