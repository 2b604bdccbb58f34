-- The cards by the month in which they were ordered. In Spark SQL.
SELECT
    trunc(CAST(ordered_date AS DATE), 'month') AS order_month,
    count(*) AS n_cards,
    count_if(is_slow) AS n_slow,
    count_if(is_cancelled) AS n_cancelled,
    count_if(is_slow AND is_cancelled) AS n_slow_cancelled,
    avg(n_days_active) AS mean_days_active,
    sum(total_spent) AS top_spent
FROM card_facts
GROUP BY order_month
