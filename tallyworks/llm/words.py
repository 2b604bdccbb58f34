"""Vectorised word splitting and hashing that operates directly on Arrow buffers."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyworks.llm.arrays import lengths_to_offsets, mix64

# The ASCII whitespace characters that delimit words throughout this package.
WHITE_SPACE = r"\x20\x09-\x0D"

# Bytes of text that a task processes at a time. A longer document gets its own chunk.
CHUNK_BYTES = 4 << 20

_LONG_WORD_BYTES = 32
_PREFIX_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words:
    """A column of texts split into words. Null texts have no words.

    Text ``t`` has ``counts[t]`` words, at indices ``offsets[t]:offsets[t + 1]``, and word
    ``i`` is ``data[starts[i]:ends[i]]``.
    """

    def __init__(self, texts: pa.Array):
        space_terminated = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", " "
        )
        self.text_starts = lengths_to_offsets(
            pc.binary_length(space_terminated).to_numpy()
        )
        self.data = np.frombuffer(
            space_terminated.buffers()[2], np.uint8, self.text_starts[-1]
        )
        is_space = (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))
        boundaries = np.flatnonzero(np.diff(is_space, prepend=True))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word.

        Words up to ``_LONG_WORD_BYTES`` long are hashed in vectorised steps of eight bytes.
        """
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_windows[self.starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        hashes += lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                uint64_windows[self.starts[pending] + offset]
                & _PREFIX_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return hashes


def chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches by the size of their ``text`` column to bound a task's memory usage."""
    for batch in batches:
        for start, end in _chunk_bounds(batch["text"]):
            yield batch[start:end]


def pieces(texts: pa.Array, size: int) -> Iterator[pa.Array]:
    """Split a column at text boundaries into slices of about ``size`` bytes."""
    return (texts[start:end] for start, end in _chunk_bounds(texts, size))


def map_texts(
    func: Callable[[pa.Array], pa.Array], result_type: str, text: Column
) -> Column:
    """Apply ``func`` to chunks of texts in an Arrow UDF. It must return one result per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        results = [func(texts[start:end]) for start, end in _chunk_bounds(texts)]
        # Workers are reused across tasks and would otherwise retain Arrow's freed memory.
        pa.default_memory_pool().release_unused()
        return pa.concat_arrays(results)

    # Mark as nondeterministic so Spark does not inline the UDF into a filter and run it twice.
    return F.arrow_udf(apply_in_chunks, result_type).asNondeterministic()(
        text.cast("string")
    )


def _chunk_bounds(
    texts: pa.Array, size: int = CHUNK_BYTES
) -> Iterator[tuple[int, int]]:
    text_starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    chunk_starts = np.flatnonzero(np.diff(text_starts // size, prepend=-1))
    return pairwise([*chunk_starts.tolist(), len(texts)])
