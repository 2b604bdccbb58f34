-- Base58Check by long multiplication in 32-bit limbs, lowest first. Each digit carries one limb
-- on; what is left over is carried through at the end.
WITH spelled AS (
    SELECT written,
        regexp_replace(written, '[\x09-\x0d\x1c-\x1f\x{85}\p{Z}]+$', '') AS address,
        list_transform(
            range(1, length(address) + 1),
            lambda i: strpos('123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz', address[i]) - 1
        ) AS digits
    FROM (SELECT DISTINCT written FROM {{address_mentions}} WHERE written IS NOT NULL)
),
multiplied AS (
    SELECT *, list_reduce(
        list_transform(digits, lambda d: [greatest(d, 0)]),
        lambda limbs, digit: list_transform(
            limbs,
            lambda limb, i: limb * 58 % 4294967296
                + CASE WHEN i = 1 THEN digit[1] ELSE limbs[i - 1] * 58 // 4294967296 END
        ),
        list_transform(range(len(digits) // 5 + 2), lambda i: 0::BIGINT)
    ) AS loose
    FROM spelled
),
carried AS (
    SELECT *, ltrim(list_reduce(
        list_transform(loose, lambda limb: {'carry': limb, 'text': ''}),
        lambda done, limb: {
            'carry': (done.carry + limb.carry) // 4294967296,
            'text': printf('%08x', (done.carry + limb.carry) % 4294967296) || done.text
        },
        {'carry': 0::BIGINT, 'text': ''}
    ).text, '0') AS number
    FROM multiplied
),
decoded AS (
    SELECT *,
        repeat('00', length(address) - length(ltrim(address, '1')))
            || repeat('0', length(number) % 2) || number AS bytes
    FROM carried
)
SELECT written, address, left(bytes, -8) AS payload_hex,
    CASE
        WHEN list_contains(digits, -1) THEN 'bad_symbol'
        WHEN length(bytes) < 8 THEN 'too_short'
        WHEN left(sha256(unhex(sha256(unhex(payload_hex)))), 8) = right(bytes, 8) THEN 'valid'
        ELSE 'bad_checksum'
    END AS verdict
FROM decoded
