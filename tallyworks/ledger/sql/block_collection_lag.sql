SELECT block_height,
    make_timestamp(min(block_time) * 1000000) AS block_time,
    count(*) AS n_pages,
    (epoch_us(min(fetched_at)) - min(block_time) * 1000000) / 1e6 AS seconds_to_first_page,
    (epoch_us(max(fetched_at)) - min(block_time) * 1000000) / 1e6 AS seconds_to_last_page
FROM (
    SELECT block_height, page, min(txs[1].block_time) AS block_time, min(fetched_at) AS fetched_at
    FROM {{placed_pages}}
    GROUP BY ALL
)
GROUP BY ALL
