SELECT make_timestamp((floor(block_time / 300)::BIGINT - back) * 300000000) AS window_start,
    count(*) AS n, sum(fee)::BIGINT AS total_fees, round_even(avg(fee), 0)::BIGINT AS avg_fee,
    max(fee) AS max_fee
FROM (SELECT *, unnest([0, 1]) AS back FROM {{ledger_records}} WHERE block_time IS NOT NULL)
GROUP BY 1
