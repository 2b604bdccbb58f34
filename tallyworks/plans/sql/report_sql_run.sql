SELECT date_trunc('month', ordered_date)::DATE AS order_month,
    count(*) AS n_cards,
    count(slow.card_id) AS n_slow,
    count(cancelled.card_id) AS n_cancelled,
    count(*) FILTER (slow.card_id = cancelled.card_id) AS n_slow_cancelled,
    avg(n_days_active) AS mean_days_active,
    sum(total_spent) AS top_spent
FROM {{card_lifecycle}} AS cards
LEFT JOIN {{slow_cards}} AS slow ON slow.card_id = cards.card_id
LEFT JOIN {{cancelled_cards}} AS cancelled ON cancelled.card_id = cards.card_id
LEFT JOIN {{top_spenders}} AS top ON top.card_id = cards.card_id
GROUP BY 1
