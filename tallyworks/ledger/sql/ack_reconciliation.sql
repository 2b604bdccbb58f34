WITH sent AS (SELECT fetch_id, len(txs)::INT AS n_sent FROM block_pages WHERE len(txs) > 0)
SELECT fetch_id, n_sent, count(acked_at) AS n_acks,
    first(total_processed ORDER BY acked_at DESC, total_processed DESC NULLS LAST) AS n_processed,
    CASE
        WHEN n_sent IS NULL THEN 'unexpected'
        WHEN n_acks = 0 THEN 'unacknowledged'
        WHEN n_processed = n_sent THEN 'match'
        ELSE 'mismatch'
    END AS verdict
FROM sent FULL JOIN (SELECT DISTINCT * FROM page_acks) USING (fetch_id)
GROUP BY 1, 2
