SELECT lag(block_height) OVER rising + 1 AS first_missing,
    block_height - 1 AS last_missing,
    last_missing - first_missing + 1 AS n_missing,
    min(block_time) - lag(min(block_time)) OVER rising AS gap_seconds
FROM {{page_entries}}
WHERE block_height IS NOT NULL
GROUP BY block_height
WINDOW rising AS (ORDER BY block_height)
QUALIFY n_missing > 0
