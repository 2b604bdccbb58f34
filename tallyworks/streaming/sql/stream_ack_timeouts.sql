SELECT p.fetch_id, p.fetched_at, min(a.acked_at) AS confirmed_at, confirmed_at IS NULL AS timed_out
FROM block_pages p
LEFT JOIN page_acks a
    ON a.fetch_id = p.fetch_id AND a.total_processed = len(p.txs)
    AND a.acked_at BETWEEN p.fetched_at AND p.fetched_at + INTERVAL 60 SECONDS
WHERE len(p.txs) > 0
GROUP BY 1, 2
