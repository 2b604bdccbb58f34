SELECT * EXCLUDE (status),
    ((SELECT max(tx_date) FROM card_transactions)::DATE - tx_date::DATE)::INT AS days_pending
FROM {{stream_tx_current_status}}
WHERE status = 'pending' AND days_pending > 7
