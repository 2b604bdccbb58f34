SELECT fetch_id, block_height, page, pos, fee, block_time, transaction_value,
    coalesce(list(written ORDER BY place) FILTER (side = 'input'), []) AS input_addresses,
    coalesce(list(written ORDER BY place) FILTER (side = 'output'), []) AS output_addresses
FROM {{page_entries}} LEFT JOIN {{valid_mentions}} USING (fetch_id, pos)
GROUP BY ALL
