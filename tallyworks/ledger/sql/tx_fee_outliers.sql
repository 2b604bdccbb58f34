SELECT block_height, page, pos, fee,
    median(fee) OVER same_block AS median_fee, fee / median_fee AS fee_ratio
FROM {{ledger_records}}
WHERE fee > 0
WINDOW same_block AS (PARTITION BY block_height)
QUALIFY count(*) OVER same_block >= 5 AND fee > 10 * median_fee
