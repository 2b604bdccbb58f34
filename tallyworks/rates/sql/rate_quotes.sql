WITH members AS (
    SELECT response_id, rate_date,
        unnest(json_keys(rates)) AS symbol,
        unnest(json_extract(rates, '$.*')) AS written,
        generate_subscripts(json_keys(rates), 1) AS place
    FROM {{usable_rate_replies}}
)
SELECT response_id, rate_date, symbol,
    CASE WHEN json_type(written) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN written::DOUBLE END AS dollar
FROM members
QUALIFY place = max(place) OVER (PARTITION BY response_id, symbol)
