SELECT id, count(*) AS n_rows, count(DISTINCT t) AS n_versions,
    list_filter([
        CASE WHEN count(DISTINCT [card_id]) > 1 THEN 'card_id' END,
        CASE WHEN count(DISTINCT [merchant_name]) > 1 THEN 'merchant_name' END,
        CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END,
        CASE WHEN count(DISTINCT [transaction_amount]) > 1 THEN 'transaction_amount' END,
        CASE WHEN count(DISTINCT [transaction_currency]) > 1 THEN 'transaction_currency' END,
        CASE WHEN count(DISTINCT [tx_date]) > 1 THEN 'tx_date' END
    ], lambda name: name IS NOT NULL) AS differing_columns
FROM card_transactions t
GROUP BY id
HAVING count(*) > 1
