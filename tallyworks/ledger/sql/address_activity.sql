SELECT address,
    count(*) FILTER (side = 'input') AS n_sent,
    count(*) FILTER (side = 'output') AS n_received,
    count(DISTINCT block_height) AS n_blocks,
    min(block_height) AS first_height,
    max(block_height) AS last_height,
    coalesce(sum(fee) FILTER (side = 'input'), 0)::BIGINT AS sent_fees
FROM {{record_addresses}}
GROUP BY 1
