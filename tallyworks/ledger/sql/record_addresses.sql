SELECT DISTINCT fetch_id, pos, block_height, fee, transaction_value, side, address
FROM {{ledger_records}} JOIN {{valid_mentions}} USING (fetch_id, pos)
