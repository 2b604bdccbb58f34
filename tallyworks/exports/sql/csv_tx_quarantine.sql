SELECT drop_id, line_no, problem, good[1]::BIGINT AS id, good[2]::BIGINT AS card_id,
    good[3] AS merchant_name, good[4] AS status, good[5]::DOUBLE AS transaction_amount,
    good[6] AS transaction_currency, good[7]::TIMESTAMP AS tx_date
FROM (
    SELECT *, CASE WHEN problem IS NULL THEN fields END AS good
    FROM {{csv_line_problems}}
    WHERE file_name = 'transactions.csv'
)
