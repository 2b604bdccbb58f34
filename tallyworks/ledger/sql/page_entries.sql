SELECT fetch_id, fetched_at, page, pos, entry.block_height, entry.block_time, entry.fee,
    entry.outputs_value + entry.fee AS transaction_value,
    coalesce(flatten(list_transform(entry.inputs, lambda part: part.prev_addresses)), []) AS inputs,
    coalesce(flatten(list_transform(entry.outputs, lambda part: part.addresses)), []) AS outputs
FROM (
    SELECT *, unnest(txs) AS entry, (generate_subscripts(txs, 1) - 1)::INT AS pos FROM block_pages
)
