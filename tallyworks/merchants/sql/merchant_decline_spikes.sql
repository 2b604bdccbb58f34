WITH days AS (
    SELECT merchant_name, tx_date::DATE AS tx_day, count(DISTINCT id) AS n_ids,
        count(DISTINCT id) FILTER (status = 'declined') AS n_declined
    FROM card_transactions
    WHERE merchant_name IS NOT NULL AND tx_date IS NOT NULL
    GROUP BY ALL
),
rated AS (
    SELECT d.*, (coalesce(sum(b.n_declined), 0) + 1) / (coalesce(sum(b.n_ids), 0) + 2) AS usual_rate
    FROM days d
    LEFT JOIN days b ON b.merchant_name = d.merchant_name AND d.tx_day - b.tx_day BETWEEN 1 AND 28
    GROUP BY ALL
)
SELECT *, (n_declined - n_ids * usual_rate) / sqrt(n_ids * usual_rate * (1 - usual_rate)) AS z_score
FROM rated
WHERE n_declined >= 5 AND z_score > 3
