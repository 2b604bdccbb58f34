WITH documents AS (
    SELECT response_id, fetched_at, CASE WHEN json_valid(body) THEN body::JSON END AS document
    FROM rate_responses
)
SELECT response_id, fetched_at,
    try_cast(document ->> '$.date' AS DATE) AS rate_date,
    document -> '$.rates' AS rates
FROM documents
WHERE (document ->> '$.base') = 'USD'
    AND json_type(document, '$.rates') = 'OBJECT'
    AND regexp_full_match(document ->> '$.date', '\d{4}-\d\d-\d\d')
    AND year(rate_date) >= 1
