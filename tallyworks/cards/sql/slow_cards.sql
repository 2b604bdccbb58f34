SELECT card_id, activation_date, first_used_date
FROM {{card_lifecycle}}
WHERE activation_date::DATE - issued_date::DATE > 3
    AND first_used_date::DATE - issued_date::DATE > 10
