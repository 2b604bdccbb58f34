WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY merchant_name) AS n
    FROM (
        SELECT DISTINCT merchant_name, card_id
        FROM card_transactions
        WHERE status = 'completed' AND merchant_name IS NOT NULL AND card_id IS NOT NULL
    )
),
pairs AS (
    SELECT a.merchant_name, b.merchant_name AS other_merchant, count(*) AS n_shared,
        count(*) / (a.n + b.n - count(*)) AS similarity
    FROM visits a JOIN visits b ON a.card_id = b.card_id AND a.merchant_name <> b.merchant_name
    GROUP BY 1, 2, a.n, b.n
    HAVING count(*) >= 5
)
SELECT merchant_name,
    (row_number() OVER (PARTITION BY merchant_name ORDER BY similarity DESC, other_merchant))::INT
        AS place,
    other_merchant, n_shared, similarity
FROM pairs
QUALIFY place <= 5
