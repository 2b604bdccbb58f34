WITH sides AS (
    SELECT block_height, page, pos, unnest([true, false]) AS is_input,
        unnest([inputs, outputs]) AS parts, unnest([input_amounts, output_amounts]) AS amounts
    FROM {{valued_records}}
),
parts AS (
    SELECT * EXCLUDE (parts), generate_subscripts(parts, 1) AS part, unnest(parts) AS listed
    FROM sides
),
movements AS (
    SELECT address, block_height, is_input, amount
    FROM (
        SELECT * EXCLUDE (amounts, listed), amounts[part] AS amount,
            generate_subscripts(listed, 1) AS place, unnest(listed) AS written
        FROM parts
    )
    JOIN {{decoded_addresses}} USING (written)
    WHERE verdict = 'valid'
    QUALIFY place = min(place) OVER (PARTITION BY block_height, page, pos, is_input, part)
),
blocks AS (
    SELECT address, block_height,
        coalesce(sum(amount) FILTER (NOT is_input), 0)::BIGINT AS received,
        coalesce(sum(amount) FILTER (is_input), 0)::BIGINT AS spent,
        count(*) FILTER (amount IS NULL) AS n_unvalued
    FROM movements
    GROUP BY ALL
)
SELECT *, (sum(received - spent) OVER (PARTITION BY address ORDER BY block_height))::BIGINT AS balance
FROM blocks
