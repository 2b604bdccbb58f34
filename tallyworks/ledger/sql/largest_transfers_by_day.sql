SELECT block_day,
    (row_number() OVER (
        PARTITION BY block_day ORDER BY transaction_value DESC, block_height, page, pos
    ))::INT AS place,
    block_height, page, pos, transaction_value,
    transaction_value / nullif(sum(transaction_value) OVER (PARTITION BY block_day), 0) AS day_share
FROM {{ledger_records}}
WHERE block_day IS NOT NULL AND transaction_value IS NOT NULL
QUALIFY place <= 10
