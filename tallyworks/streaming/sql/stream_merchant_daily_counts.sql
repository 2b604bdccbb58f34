SELECT tx_date::DATE AS tx_day, merchant_name, status, count(DISTINCT id) AS n
FROM card_transactions
WHERE tx_date IS NOT NULL
GROUP BY 1, 2, 3
