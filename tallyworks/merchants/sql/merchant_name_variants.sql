WITH keyed AS (
    SELECT id, merchant_name,
        regexp_replace(
            trim(regexp_replace(lower(merchant_name), '[ \x09-\x0d]+', ' ', 'g'), ' '), ' #[0-9]+$', ''
        ) AS merchant_key,
        count(DISTINCT id) OVER (PARTITION BY merchant_name) AS uses
    FROM card_transactions
)
SELECT merchant_key, first(merchant_name ORDER BY uses DESC, merchant_name) AS usual_name,
    count(DISTINCT merchant_name) AS n_spellings, count(DISTINCT id) AS n_ids
FROM keyed
WHERE merchant_key <> ''
GROUP BY 1
