WITH heights AS (
    SELECT *, list_transform(txs, lambda entry: entry.block_height) AS listed FROM block_pages
)
SELECT fetch_id, coalesce(len(txs), 0)::INT AS n_txs,
    list_min(listed) AS min_height, list_max(listed) AS max_height,
    CASE
        WHEN page IS DISTINCT FROM requested_page THEN 'wrong_page'
        WHEN n_txs = 0 THEN 'empty'
        WHEN min_height <> max_height THEN 'mixed_blocks'
        WHEN list_count(listed) < n_txs THEN 'no_height'
        WHEN page_total IS NULL OR page_total < page THEN 'bad_total'
        ELSE 'ok'
    END AS verdict
FROM heights
