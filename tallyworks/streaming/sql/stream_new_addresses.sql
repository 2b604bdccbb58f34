SELECT address, fetch_id, fetched_at AS first_seen_at, block_height, side
FROM {{valid_mentions}} JOIN {{page_entries}} USING (fetch_id, pos)
QUALIFY row_number() OVER (PARTITION BY address ORDER BY fetch_id, pos, side) = 1
