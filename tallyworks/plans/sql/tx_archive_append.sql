WITH added AS (
    SELECT * EXCLUDE (drop_id, line_no, problem) FROM {{csv_tx_quarantine}} WHERE problem IS NULL
    EXCEPT
    SELECT * FROM card_transactions
)
SELECT date_trunc('month', tx_date)::DATE AS tx_month,
    count(*) FILTER (NOT is_added) AS n_initial,
    count(*) FILTER (is_added) AS n_added,
    count(DISTINCT id) AS n_ids
FROM (
    SELECT DISTINCT *, false AS is_added FROM card_transactions
    UNION ALL
    SELECT *, true FROM added
)
GROUP BY 1
