WITH contents AS (
    SELECT block_height, page, fetch_id,
        list_transform(txs, lambda entry: (
            entry.fee, entry.block_time, entry.block_height, entry.outputs_value,
            list_transform(entry.inputs, lambda part: part.prev_addresses),
            list_transform(entry.outputs, lambda part: part.addresses)
        )) AS content
    FROM {{placed_pages}}
)
SELECT block_height, page, count(*) AS n_fetches, count(DISTINCT content) AS n_versions,
    min(fetch_id) AS first_fetch_id,
    min(fetch_id) FILTER (content IS DISTINCT FROM original) AS first_changed_fetch_id
FROM (
    SELECT *, first(content) OVER (PARTITION BY block_height, page ORDER BY fetch_id) AS original
    FROM contents
)
GROUP BY 1, 2
HAVING count(*) > 1
