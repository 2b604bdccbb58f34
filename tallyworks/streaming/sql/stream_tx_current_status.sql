SELECT * FROM card_transactions
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY tx_date DESC NULLS LAST, status IS NOT DISTINCT FROM 'pending', status DESC NULLS LAST,
        transaction_amount DESC NULLS LAST, merchant_name DESC NULLS LAST,
        transaction_currency DESC NULLS LAST, card_id DESC NULLS LAST
) = 1
