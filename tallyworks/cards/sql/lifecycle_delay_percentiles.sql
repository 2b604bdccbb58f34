WITH lifecycle AS {{card_lifecycle}},
delays AS (
    SELECT 'order_to_issue' AS stage, ordered_date, issued_date::DATE - ordered_date::DATE AS delay
    FROM lifecycle
    UNION ALL
    SELECT 'issue_to_activation', ordered_date, activation_date::DATE - issued_date::DATE
    FROM lifecycle
    UNION ALL
    SELECT 'issue_to_first_use', ordered_date, first_used_date::DATE - issued_date::DATE
    FROM lifecycle
)
SELECT stage, date_trunc('month', ordered_date)::DATE AS order_month, count(*) AS n_cards,
    avg(delay) AS mean_days,
    quantile_cont(delay, 0.5) AS p50_days,
    quantile_cont(delay, 0.9) AS p90_days
FROM delays
WHERE delay IS NOT NULL
GROUP BY 1, 2
