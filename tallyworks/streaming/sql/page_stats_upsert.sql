SELECT block_height, page, fetch_id, n, total_fees, avg_fee, count(*) OVER same_page AS n_fetches
FROM {{page_fee_stats}}
WHERE block_height IS NOT NULL AND page IS NOT NULL
WINDOW same_page AS (PARTITION BY block_height, page)
QUALIFY fetch_id = max(fetch_id) OVER same_page
