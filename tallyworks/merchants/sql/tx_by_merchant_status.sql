SELECT merchant_name, status, count(DISTINCT id) AS n
FROM card_transactions
GROUP BY 1, 2
ORDER BY n DESC
