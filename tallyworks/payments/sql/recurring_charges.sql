WITH dates AS (
    SELECT DISTINCT
        struct_pack(card_id, merchant_name, transaction_amount, transaction_currency) AS terms,
        tx_date::DATE AS day
    FROM {{charges}}
),
gaps AS (SELECT *, day - lag(day) OVER (PARTITION BY terms ORDER BY day) AS gap FROM dates),
runs AS (
    SELECT *, max(CASE WHEN gap BETWEEN 27 AND 33 THEN NULL ELSE day END)
        OVER (PARTITION BY terms ORDER BY day) AS first_day
    FROM gaps
)
SELECT terms.*, first_day, last_day, n_days
FROM (SELECT terms, first_day, max(day) AS last_day, count(*) AS n_days FROM runs GROUP BY 1, 2)
WHERE n_days >= 3
