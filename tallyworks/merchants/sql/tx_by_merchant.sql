SELECT merchant_name, count(DISTINCT (id, status)) AS n, count(DISTINCT id) AS n_distinct_ids
FROM card_transactions
GROUP BY 1
