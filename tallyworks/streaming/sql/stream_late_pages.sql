SELECT fetch_id, block_height, page,
    max(txs[1].block_time) OVER (ORDER BY fetch_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
        - txs[1].block_time AS lag_seconds,
    fetch_id > min(fetch_id) OVER (PARTITION BY block_height, page) AS is_replay
FROM {{placed_pages}}
WHERE txs[1].block_time IS NOT NULL
QUALIFY lag_seconds > 3600
