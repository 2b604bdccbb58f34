"""Base58Check validation for ledger addresses.

Decoding requires arbitrary-precision integers, which Spark lacks, so it runs in Arrow UDFs.
"""

import sys
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Base58 digits in ascending order of value. Excludes 0, I, O and l.
ALPHABET = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
CHECKSUM_BYTES = 4

# Limit memory use: decoding takes about 30x an address's size, and a row may contain thousands.
ADDRESS_BATCH_SIZE = 4_096

_INVALID_DIGIT = 255
_BYTE_TO_DIGIT = bytes(
    ALPHABET.index(chr(byte)) if chr(byte) in ALPHABET else _INVALID_DIGIT
    for byte in range(256)
)

# Typical addresses have at most _SHORT digits, so their values fit in _WORDS 32-bit words.
_SHORT, _WORDS = 43, 8
_PLACE_VALUES = np.array(
    [
        np.frombuffer((58**power).to_bytes(4 * _WORDS), ">u4")
        for power in reversed(range(_SHORT))
    ],
    "float64",
)

# Serialize this module with each task so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def inspect_address(address: Column) -> Column:
    """Return a struct of the address's ``verdict``, ``trimmed`` text and, if valid, ``payload``.

    Trailing whitespace is ignored. ``verdict`` is 'bad_symbol', 'too_short', 'bad_checksum'
    or 'valid', and null for a null address. Payload length and version are not validated.
    """
    return F.arrow_udf(_inspect, "verdict string, trimmed string, payload binary")(
        address
    )


def filter_valid_addresses(address_lists: Column, *, trim: bool = False) -> Column:
    """Drop invalid and null addresses from an array of address arrays, preserving order.

    If ``trim`` is set, also strip trailing whitespace from the remaining addresses.
    """

    def filter_batch(batch: pa.Array) -> pa.Array:
        inner_lists = batch.flatten()
        raw_addresses = inner_lists.flatten()
        results, indices = _inspect_distinct(raw_addresses)
        is_valid = (
            pc.equal(results.field("verdict"), "valid").take(indices).fill_null(False)
        )
        valid_addresses = (
            results.field("trimmed").take(indices) if trim else raw_addresses
        ).filter(is_valid)
        filtered_lists = pa.ListArray.from_arrays(
            _cumulative_count(is_valid)[_offsets(inner_lists)], valid_addresses
        )
        return pa.ListArray.from_arrays(_offsets(batch), filtered_lists)

    return F.arrow_udf(filter_batch, "array<array<string>>")(address_lists)


def _inspect(addresses: pa.Array) -> pa.Array:
    results, indices = _inspect_distinct(addresses)
    return results.take(indices)


def _inspect_distinct(addresses: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Decode each distinct address once and return the results with each input's index into them."""
    encoded = addresses.dictionary_encode()
    offsets = range(0, max(len(encoded.dictionary), 1), ADDRESS_BATCH_SIZE)
    results = [
        _decode_addresses(encoded.dictionary.slice(offset, ADDRESS_BATCH_SIZE))
        for offset in offsets
    ]
    return pa.concat_arrays(results), encoded.indices


def _decode_addresses(addresses: pa.Array) -> pa.Array:
    trimmed = [address.rstrip() for address in addresses.to_numpy(zero_copy_only=False)]
    digit_sequences = [
        address.encode().translate(_BYTE_TO_DIGIT) for address in trimmed
    ]
    results = list(
        map(_validate_address, digit_sequences, _decode_short_base58(digit_sequences))
    )
    fields = {
        "verdict": pa.array([status for status, _ in results], pa.string()),
        "trimmed": pa.array(trimmed, pa.string()),
        "payload": pa.array([payload for _, payload in results], pa.binary()),
    }
    return pa.StructArray.from_arrays(fields.values(), fields.keys())


def _validate_address(digits: bytes, short_value: bytes) -> tuple[str, bytes | None]:
    if _INVALID_DIGIT in digits:
        return "bad_symbol", None
    value = (
        short_value
        if len(digits) <= _SHORT
        else _decode_long_base58(digits).to_bytes(len(digits))
    )
    decoded = bytes(len(digits) - len(digits.lstrip(b"\0"))) + value.lstrip(b"\0")
    if len(decoded) < CHECKSUM_BYTES:
        return "too_short", None
    payload = decoded[:-CHECKSUM_BYTES]
    if sha256(sha256(payload).digest()).digest().startswith(decoded[-CHECKSUM_BYTES:]):
        return "valid", payload
    return "bad_checksum", None


def _decode_short_base58(digit_sequences: list[bytes]) -> list[bytes]:
    """Decode Base58 numbers to big-endian bytes with a single exact matrix multiplication.

    Inputs longer than ``_SHORT`` digits decode to zero; use ``_decode_long_base58`` for those.
    """
    short_sequences = [
        digits if len(digits) <= _SHORT else b"" for digits in digit_sequences
    ]
    padded = b"".join(digits.rjust(_SHORT, b"\0") for digits in short_sequences)
    words = (np.frombuffer(padded, "uint8").reshape(-1, _SHORT) @ _PLACE_VALUES).astype(
        "uint64"
    )
    for index in reversed(range(1, _WORDS)):
        words[:, index - 1] += words[:, index] >> 32
    return words.astype(">u4").view(f"V{4 * _WORDS}").ravel().tolist()


def _decode_long_base58(digits: bytes) -> int:
    """Decode a Base58 number of any length, using divide and conquer to avoid quadratic time."""
    if len(digits) <= _SHORT:
        return int.from_bytes(_decode_short_base58([digits])[0])
    half_len = len(digits) // 2
    return _decode_long_base58(
        digits[:-half_len]
    ) * 58**half_len + _decode_long_base58(digits[-half_len:])


def _offsets(list_array: pa.Array) -> np.ndarray:
    return _cumulative_count(pc.list_value_length(list_array).fill_null(0))


def _cumulative_count(counts: pa.Array) -> np.ndarray:
    return np.concatenate(
        [[0], np.cumsum(counts.to_numpy(zero_copy_only=False))]
    ).astype("int32")
