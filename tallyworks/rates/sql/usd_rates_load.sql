SELECT symbol, dollar, rate_date
FROM {{rate_quotes}}
WHERE response_id = (
    SELECT response_id FROM {{usable_rate_replies}}
    ORDER BY rate_date DESC, fetched_at DESC, response_id DESC
    LIMIT 1
)
