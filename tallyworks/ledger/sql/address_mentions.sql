SELECT fetch_id, pos, side, generate_subscripts(listed, 1) AS place, unnest(listed) AS written
FROM (
    SELECT fetch_id, pos, unnest(['input', 'output']) AS side, unnest([inputs, outputs]) AS listed
    FROM {{page_entries}}
)
