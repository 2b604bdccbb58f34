SELECT written AS address, verdict,
    count(*) FILTER (side = 'input') AS n_inputs,
    count(*) FILTER (side = 'output') AS n_outputs
FROM {{address_mentions}} JOIN {{decoded_addresses}} USING (written)
GROUP BY 1, 2
