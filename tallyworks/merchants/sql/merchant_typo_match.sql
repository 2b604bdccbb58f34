-- Compares all pairs. DuckDB's own edit distance counts bytes, not characters.
WITH spellings AS (
    SELECT merchant_name AS name, count(DISTINCT id) AS n, length(merchant_name) AS size
    FROM card_transactions
    WHERE merchant_name IS NOT NULL
    GROUP BY 1
),
pairs AS (
    SELECT r.name AS merchant_name, r.n AS n_ids, c.name AS matched_name, c.n AS matched_n_ids,
        greatest(r.size, c.size) AS longer
    FROM spellings r JOIN spellings c ON c.n >= 5 * r.n AND abs(c.size - r.size) <= 1
    WHERE left(r.name, longer // 2) = left(c.name, longer // 2)
        OR right(r.name, longer // 2) = right(c.name, longer // 2)
)
SELECT merchant_name, n_ids, matched_name, matched_n_ids
FROM (SELECT *, unnest(range(longer)) AS head FROM pairs)
WHERE left(merchant_name, head) = left(matched_name, head)
    AND right(merchant_name, longer - 1 - head) = right(matched_name, longer - 1 - head)
QUALIFY row_number() OVER (PARTITION BY merchant_name ORDER BY matched_n_ids DESC, matched_name) = 1
