SELECT block_height, count(*) AS n_stored, count(*) AS n_counted, sum(fee)::BIGINT AS total_fees
FROM {{ledger_records}}
GROUP BY 1
