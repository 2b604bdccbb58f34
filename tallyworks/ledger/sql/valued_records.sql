SELECT entry.block_height, page, (place - 1)::INT AS pos, entry.fee, entry.outputs_value,
    coalesce(list_transform(entry.inputs, lambda part: part.prev_addresses), []) AS inputs,
    coalesce(list_transform(entry.outputs, lambda part: part.addresses), []) AS outputs,
    coalesce(entries[place].input_amounts, []) AS input_amounts,
    coalesce(entries[place].output_amounts, []) AS output_amounts
FROM (
    SELECT fetch_id, page, generate_subscripts(txs, 1) AS place, unnest(txs) AS entry
    FROM block_pages
)
LEFT JOIN page_amounts USING (fetch_id)
WHERE entry.block_height IS NOT NULL AND page IS NOT NULL
QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY entry.block_height, page, place)
