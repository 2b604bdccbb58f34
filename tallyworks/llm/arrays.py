"""NumPy idioms for the work inside a task: hashing, grouping and ragged arrays."""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa

# Odd multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIER_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_MULTIPLIER_2 = np.uint64(0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit integers."""
    mixed = values ^ (values >> 30)
    mixed *= _MIX_MULTIPLIER_1
    mixed ^= mixed >> 27
    mixed *= _MIX_MULTIPLIER_2
    mixed ^= mixed >> 31
    return mixed


def hash_tuples(fields: Iterable[np.ndarray]) -> np.ndarray:
    """A 64-bit hash of each tuple, given one unsigned array per field."""
    hashes = GOLDEN_GAMMA
    for field in fields:
        hashes = mix64(field + hashes)
    return hashes


def hash_sliding_windows(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of every ``n`` consecutive hashes."""
    count = max(len(hashes) - n + 1, 0)
    combined = hashes[:count].copy()
    for shift in range(1, n):
        combined *= GOLDEN_GAMMA
        combined += hashes[shift : shift + count]
    return mix64(combined)


def fast_mod(values: np.ndarray, divisor: int) -> np.ndarray:
    """``values % divisor``. NumPy divides by one number far faster than it takes remainders."""
    multiples = values // divisor
    multiples *= divisor
    return np.subtract(values, multiples, out=multiples)


class KeyIndex:
    """Where each unsigned 64-bit key first occurs, found without sorting.

    Keys are hashed to slots, and a slot keeps its earliest key. Those that lose theirs try again
    in a smaller table under another hash. ``firsts`` is the answer for the keys themselves.
    """

    def __init__(self, keys: np.ndarray):
        self._keys, self._tables = keys, []
        self.firsts = left = np.arange(len(keys), dtype=np.min_scalar_type(len(keys)))
        while len(left):
            self._tables.append(
                np.full(2 << len(left).bit_length(), len(self._keys), left.dtype)
            )
            slots = self._slots(keys, len(self._tables) - 1)
            np.minimum.at(self._tables[-1], slots, left)
            holders = self._tables[-1].take(slots)
            if left is self.firsts:
                self.firsts = holders
            else:
                self.firsts[left] = holders
            lost = np.flatnonzero(self._keys.take(holders) != keys)
            left, keys = left.take(lost), keys.take(lost)

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The first place of each key, or the place after the last for one that is absent."""
        absent = len(self._keys)
        found = np.empty(len(keys), np.int64)
        left = np.arange(len(keys))
        for attempt, table in enumerate(self._tables):
            holders = table.take(self._slots(keys, attempt)).astype(np.int64)
            found[left if attempt else slice(None)] = holders
            is_other = self._keys.take(holders, mode="clip") != keys
            lost = np.flatnonzero(is_other & (holders < absent))
            left, keys = left.take(lost), keys.take(lost)
        found[left] = absent
        return found

    def _slots(self, keys: np.ndarray, attempt: int) -> np.ndarray:
        slots = keys * np.uint64(pow(int(_MIX_MULTIPLIER_1), attempt + 1, 1 << 64))
        slots >>= 65 - len(self._tables[attempt]).bit_length()
        return slots.view(np.int64)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number distinct keys as they appear; return each key's number and each number's first key."""
    earliest = KeyIndex(keys.astype(np.uint64, copy=False)).firsts
    numbers = np.arange(len(keys), dtype=earliest.dtype)
    firsts = np.flatnonzero(earliest == numbers)
    numbers[firsts] = np.arange(len(firsts), dtype=numbers.dtype)
    return numbers.take(earliest).astype(np.int64), firsts


def repeats(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of the keys that occurred before, and where each did so first.

    Faster than ``groups`` where most keys are distinct: hashes are sorted with their places in
    the low bits, and only keys whose hashes agree are looked at again.
    """
    bits = len(keys).bit_length()
    hashes = keys * _MIX_MULTIPLIER_1
    hashes >>= bits
    hashes <<= bits
    hashes |= np.arange(len(keys), dtype=np.uint64)
    hashes.sort()
    agreeing = np.flatnonzero((hashes[1:] ^ hashes[:-1]) < (1 << bits))
    leading = np.maximum.accumulate(agreeing * (np.diff(agreeing, prepend=-2) > 1))
    hashes &= (1 << bits) - 1
    later = hashes.view(np.int64)[agreeing + 1]
    first = hashes.view(np.int64)[leading]
    clashes = np.flatnonzero(keys.take(later) != keys.take(first))
    first[clashes] = later[clashes][KeyIndex(keys[later[clashes]]).firsts]
    is_repeat = later != first
    return later[is_repeat], first[is_repeat]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where lists of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def list_element_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For lists of these lengths laid end to end: each element's list, and its index in it."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - np.repeat(
        lengths_to_offsets(lengths)[:-1], lengths
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """The rows of a matrix as an Arrow column."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def list_array_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long lists as a matrix."""
    return lists.combine_chunks().flatten().to_numpy().reshape(len(lists), -1)
