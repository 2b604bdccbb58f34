WITH sides AS (
    SELECT fetch_id, pos, block_height,
        unnest(['input', 'output']) AS side, unnest([len(inputs), len(outputs)]) AS listed
    FROM {{ledger_records}}
),
passing AS (SELECT fetch_id, pos, side, count(*) AS passed FROM {{valid_mentions}} GROUP BY ALL)
SELECT block_height, side,
    sum(listed)::BIGINT AS n_addresses,
    coalesce(sum(passed), 0)::BIGINT AS n_valid,
    n_valid / nullif(n_addresses, 0) AS valid_share,
    count(*) FILTER (listed > 0 AND passed IS NULL) AS n_emptied
FROM sides LEFT JOIN passing USING (fetch_id, pos, side)
GROUP BY 1, 2
