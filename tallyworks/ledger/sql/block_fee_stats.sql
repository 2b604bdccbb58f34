SELECT block_height, count(DISTINCT page) AS n_pages, count(*) AS n,
    sum(fee)::BIGINT AS total_fees,
    round_even(avg(fee), 0)::BIGINT AS avg_fee,
    median(fee) AS median_fee,
    max(fee) AS max_fee,
    sum(transaction_value)::BIGINT AS total_value
FROM {{ledger_records}}
GROUP BY 1
