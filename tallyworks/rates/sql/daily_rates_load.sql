SELECT symbol, rate_date AS valid_from,
    lead(rate_date) OVER (PARTITION BY symbol ORDER BY rate_date) AS valid_to,
    dollar
FROM {{rate_quotes}}
WHERE dollar > 0 AND response_id IN (
    SELECT first(response_id ORDER BY fetched_at DESC, response_id DESC)
    FROM {{usable_rate_replies}}
    GROUP BY rate_date
)
