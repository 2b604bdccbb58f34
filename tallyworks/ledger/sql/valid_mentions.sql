SELECT fetch_id, pos, side, place, written, address
FROM {{address_mentions}} JOIN {{decoded_addresses}} USING (written)
WHERE verdict = 'valid'
