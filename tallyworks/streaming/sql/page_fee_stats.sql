SELECT fetch_id, first(block_height ORDER BY pos) AS block_height, page, count(*) AS n,
    sum(fee)::BIGINT AS total_fees, round_even(avg(fee), 0)::BIGINT AS avg_fee
FROM {{page_entries}}
GROUP BY fetch_id, page
