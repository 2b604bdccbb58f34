WITH listed AS {{record_addresses}},
pairs AS (
    SELECT i.address AS from_address, o.address AS to_address,
        i.transaction_value / count(*) OVER (PARTITION BY fetch_id, pos) AS part
    FROM listed i JOIN listed o USING (fetch_id, pos)
    WHERE i.side = 'input' AND o.side = 'output'
)
SELECT from_address, to_address, count(*) AS n_txs, sum(part) AS total_value
FROM pairs
WHERE from_address <> to_address
GROUP BY 1, 2
