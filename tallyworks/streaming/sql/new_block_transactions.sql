SELECT * FROM {{block_transactions}} SEMI JOIN {{ledger_records}} USING (fetch_id, pos)
