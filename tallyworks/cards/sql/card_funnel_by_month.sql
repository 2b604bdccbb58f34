SELECT
    date_trunc('month', ordered_date)::DATE AS order_month,
    count(*) AS n_ordered,
    count(issued_date) AS n_issued,
    count(activation_date) FILTER (issued_date IS NOT NULL) AS n_activated,
    count(first_used_date) FILTER (issued_date IS NOT NULL AND activation_date IS NOT NULL) AS n_used,
    count(*) FILTER (card_id IN (SELECT card_id FROM {{slow_cards}})) AS n_slow
FROM {{card_lifecycle}}
GROUP BY 1
