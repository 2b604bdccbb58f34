SELECT *, lag(id) OVER alike AS previous_id,
    (epoch_us(tx_date) - epoch_us(lag(tx_date) OVER alike)) / 1e6 AS gap_seconds
FROM {{charges}}
WINDOW alike AS (
    PARTITION BY card_id, merchant_name, transaction_amount, transaction_currency
    ORDER BY tx_date, id
)
QUALIFY gap_seconds <= 60
