SELECT *, make_timestamp(block_time * 1000000)::DATE AS block_day
FROM {{page_entries}}
WHERE block_height IS NOT NULL AND page IS NOT NULL
QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY block_height, page, pos)
