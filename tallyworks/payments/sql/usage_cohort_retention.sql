WITH uses AS (
    SELECT card_id, tx_date,
        date_trunc('month', min(tx_date) OVER (PARTITION BY card_id))::DATE AS cohort_month
    FROM card_transactions
    WHERE card_id IS NOT NULL AND tx_date IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT card_id) AS cohort_size FROM uses GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, tx_date)::INT AS months_since,
    count(DISTINCT card_id) AS n_active, cohort_size, n_active / cohort_size AS retention
FROM uses JOIN sizes USING (cohort_month)
GROUP BY 1, 2, cohort_size
