WITH blocks AS (
    SELECT block_height, count(*) AS n_fetches,
        max(page_total) FILTER (page_total > 0) AS n_expected,
        list(DISTINCT page) AS fetched
    FROM {{placed_pages}}
    GROUP BY 1
)
SELECT block_height, n_fetches, n_expected, len(fetched) AS n_pages, len(lost)::INT AS n_missing,
    lost[1]::INT AS first_missing_page, coalesce(len(lost) = 0, false) AS is_complete
FROM (
    SELECT *, list_filter(generate_series(1, n_expected), lambda p: p NOT IN fetched) AS lost
    FROM blocks
)
