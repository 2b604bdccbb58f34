SELECT DISTINCT address,
    CASE WHEN payload_hex <> '' THEN ('0x' || left(payload_hex, 2))::INT END AS version_byte,
    (length(payload_hex) // 2)::INT AS n_bytes,
    payload_hex
FROM {{decoded_addresses}}
WHERE verdict = 'valid'
