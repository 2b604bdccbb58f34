WITH expected AS (
    SELECT block_height, unnest(generate_series(1, max(page_total))) AS page
    FROM {{placed_pages}}
    GROUP BY block_height
),
missing AS (
    SELECT *, page - row_number() OVER (PARTITION BY block_height ORDER BY page) AS run
    FROM (FROM expected EXCEPT SELECT block_height, page FROM {{placed_pages}})
)
SELECT block_height, min(page)::INT AS first_page, max(page)::INT AS last_page
FROM missing
GROUP BY block_height, run
